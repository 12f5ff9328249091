-- Quarantine rows erased per request, credited to the earliest request.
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
first_delivery AS (
    SELECT seq, payload FROM (
        SELECT seq, payload, row_number() OVER (PARTITION BY seq ORDER BY received_at, payload) AS rn
        FROM request_feed
    ) WHERE rn = 1
),
records AS (
    SELECT seq, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS r FROM first_delivery
),
events AS (
    SELECT seq,
        json_extract_string(r, '$.eventName') AS event_name,
        to_timestamp(CAST(json_extract(r, '$.dynamodb.ApproximateCreationDateTime') AS DOUBLE)) AS created_at,
        coalesce(json_extract_string(r, '$.dynamodb.NewImage.request_id.S'), json_extract_string(r, '$.dynamodb.OldImage.request_id.S')) AS request_id,
        json_extract_string(r, '$.dynamodb.NewImage.patient_id_hash.S') AS patient_id_hash,
        json_extract_string(r, '$.dynamodb.NewImage.status.S') AS status,
        json_extract_string(r, '$.dynamodb.OldImage.status.S') AS old_status,
        CASE WHEN regexp_full_match(json_extract_string(r, '$.dynamodb.NewImage.requested_at.S'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(r, '$.dynamodb.NewImage.requested_at.S'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(r, '$.dynamodb.NewImage.requested_at.S') ELSE json_extract_string(r, '$.dynamodb.NewImage.requested_at.S') || 'Z' END AS TIMESTAMPTZ) END AS requested_at,
        json_extract(r, '$.dynamodb.NewImage') IS NOT NULL AS has_new,
        json_extract_string(r, '$.dynamodb.NewImage.updated_at.S') AS updated_at_text,
        json_extract_string(r, '$.dynamodb.NewImage.requested_at.S') AS requested_at_text,
        json_extract_string(r, '$.dynamodb.NewImage.completed_at.S') AS completed_at_text,
        json_extract_string(r, '$.dynamodb.NewImage.error_message.S') AS error_message,
        json_extract_string(r, '$.dynamodb.NewImage.audit_log.S') AS audit_log
    FROM records
),
actionable AS (
    SELECT request_id, arg_min(patient_id_hash, seq) AS patient_id_hash, arg_min(requested_at, seq) AS requested_at, min(seq) AS seq
    FROM events
    WHERE event_name = 'INSERT' AND status = 'APPROVED' AND coalesce(length(request_id) > 0, false)
      AND coalesce(regexp_full_match(patient_id_hash, '[0-9a-f]{64}'), false)
    GROUP BY request_id
),
credited AS (
    SELECT patient_id_hash, arg_min(request_id, (requested_at IS NULL, requested_at, request_id)) AS credited_id
    FROM actionable GROUP BY patient_id_hash
)
SELECT a.request_id,
       CASE WHEN a.request_id = k.credited_id THEN coalesce(q.n, 0) ELSE 0 END AS rows_deleted,
       CAST(CASE WHEN a.request_id = k.credited_id THEN coalesce(q.p, 0) ELSE 0 END AS INTEGER) AS partitions_affected
FROM actionable a JOIN credited k USING (patient_id_hash)
LEFT JOIN (SELECT patient_id_hash, count(*) AS n, count(DISTINCT (year, month, day)) AS p FROM validated WHERE NOT is_valid GROUP BY 1) q USING (patient_id_hash)
