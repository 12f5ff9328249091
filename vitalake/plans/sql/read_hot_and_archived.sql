-- Every row of the lake; days at least 90 days before 2024-02-15 lie in the archive.
-- Times are returned as UTC timestamps without a zone.
SELECT record_id, patient_id_hash, timezone('UTC', timestamp) AS timestamp, event_type, heart_rate, blood_pressure_systolic,
       blood_pressure_diastolic, temperature_celsius, oxygen_saturation, source, version, is_test,
       timezone('UTC', processed_at) AS processed_at, year, month, day,
       CASE WHEN DATE '2024-02-15' - CAST(year || '-' || month || '-' || day AS DATE) >= 90 THEN 'archived' ELSE 'hot' END AS tier
FROM curated_vitals
