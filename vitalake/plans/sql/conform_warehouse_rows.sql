-- Curated rows typed and checked for the warehouse, loaded at 2024-04-01.
-- Times are returned as UTC timestamps without a zone.
SELECT "record_id", "patient_id_hash", timezone('UTC', "timestamp") AS "timestamp", "event_type", "heart_rate", "blood_pressure_systolic", "blood_pressure_diastolic", "temperature_celsius", "oxygen_saturation", "source", "version", "is_test", timezone('UTC', "processed_at") AS "processed_at", "year", "month", "day", timezone('UTC', "loaded_at") AS "loaded_at" FROM (
WITH stripped AS (
    SELECT delivery_file, line_no, arrived_at, year, month, day, line,
           regexp_replace(line, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM vital_lines
),
classified AS (
    SELECT *,
        CASE WHEN t = '' THEN 'blank'
             WHEN NOT json_valid(t) THEN 'dead_letter'
             WHEN json_type(t) = 'OBJECT' THEN 'reading'
             ELSE 'dead_letter' END AS kind
    FROM stripped
),
parsed AS (
    SELECT delivery_file, line_no, arrived_at, year, month, day, line, CAST(t AS JSON) AS j
    FROM classified WHERE kind = 'reading'
),
readings AS (
    SELECT delivery_file, line_no, arrived_at, year, month, day, line,
        CASE WHEN json_type(j, '$.record_id') = 'VARCHAR' THEN json_extract_string(j, '$.record_id') END AS record_id,
        CASE WHEN json_type(j, '$.patient_id') = 'VARCHAR' THEN json_extract_string(j, '$.patient_id') END AS patient_id,
        CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS timestamp_text,
        CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
        CASE
            WHEN json_type(j, '$.data.heart_rate') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(json_extract(j, '$.data.heart_rate') AS DOUBLE)
            WHEN json_type(j, '$.data.heart_rate') = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(json_extract_string(j, '$.data.heart_rate'), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(regexp_replace(json_extract_string(j, '$.data.heart_rate'), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)
        END AS heart_rate,
        CASE WHEN json_type(j, '$.data.blood_pressure_systolic') IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN TRY_CAST(json_extract(j, '$.data.blood_pressure_systolic') AS INTEGER) END AS blood_pressure_systolic,
        CASE WHEN json_type(j, '$.data.blood_pressure_diastolic') IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN TRY_CAST(json_extract(j, '$.data.blood_pressure_diastolic') AS INTEGER) END AS blood_pressure_diastolic,
        CASE WHEN json_type(j, '$.data.temperature_celsius') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(j, '$.data.temperature_celsius') AS DOUBLE) END AS temperature_celsius,
        CASE WHEN json_type(j, '$.data.oxygen_saturation') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(j, '$.data.oxygen_saturation') AS DOUBLE) END AS oxygen_saturation,
        CASE WHEN json_type(j, '$.metadata.source') = 'VARCHAR' THEN json_extract_string(j, '$.metadata.source') END AS source,
        CASE WHEN json_type(j, '$.metadata.version') = 'VARCHAR' THEN json_extract_string(j, '$.metadata.version') END AS version,
        CASE WHEN json_type(j, '$.metadata.is_test') = 'BOOLEAN' THEN CAST(json_extract(j, '$.metadata.is_test') AS BOOLEAN) END AS is_test
    FROM parsed
),
validated AS (
    SELECT *,
        sha256(patient_id || 'fixture-salt-0123456789abcdef-0123456789') AS patient_id_hash,
        CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS event_time,
        coalesce(heart_rate BETWEEN 0 AND 300, false) AS is_valid,
        CASE WHEN heart_rate IS NULL THEN 'missing_heart_rate'
             WHEN heart_rate < 0 THEN 'heart_rate_below_minimum'
             WHEN heart_rate > 300 THEN 'heart_rate_above_maximum' END AS quarantine_reason
    FROM readings
),
curated AS (
    SELECT record_id, patient_id_hash, event_time AS "timestamp", event_type, CAST(floor(heart_rate) AS INTEGER) AS heart_rate,
           blood_pressure_systolic, blood_pressure_diastolic, temperature_celsius, oxygen_saturation, source, version, is_test,
           TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at, year, month, day
    FROM validated WHERE is_valid
),
checked AS (
    SELECT *, CASE
        WHEN record_id IS NULL THEN 'record_id_null'
        WHEN length(record_id) > 64 THEN 'record_id_too_long'
        WHEN patient_id_hash IS NULL THEN 'patient_id_hash_null'
        WHEN length(patient_id_hash) > 64 THEN 'patient_id_hash_too_long'
        WHEN "timestamp" IS NULL THEN 'timestamp_null'
        WHEN length(event_type) > 50 THEN 'event_type_too_long'
        WHEN abs(round(temperature_celsius, 2)) >= 100 THEN 'temperature_celsius_out_of_range'
        WHEN abs(round(oxygen_saturation, 2)) >= 1000 THEN 'oxygen_saturation_out_of_range'
        WHEN length(source) > 100 THEN 'source_too_long'
        WHEN length(version) > 20 THEN 'version_too_long'
        WHEN year IS NULL THEN 'year_null'
        WHEN length(year) > 4 THEN 'year_too_long'
        WHEN month IS NULL THEN 'month_null'
        WHEN length(month) > 2 THEN 'month_too_long'
        WHEN day IS NULL THEN 'day_null'
        WHEN length(day) > 2 THEN 'day_too_long'
    END AS reject_reason
    FROM curated
),
conformed AS (
    SELECT record_id, patient_id_hash, "timestamp", event_type, heart_rate, blood_pressure_systolic, blood_pressure_diastolic,
           CAST(round(temperature_celsius, 2) AS DECIMAL(4,2)) AS temperature_celsius,
           CAST(round(oxygen_saturation, 2) AS DECIMAL(5,2)) AS oxygen_saturation,
           source, version, is_test, processed_at, year, month, day, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS loaded_at
    FROM checked WHERE reject_reason IS NULL
)
SELECT * FROM conformed
) AS result
