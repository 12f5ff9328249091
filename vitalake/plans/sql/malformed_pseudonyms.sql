-- Warehouse rows whose pseudonym is not 64 hex characters, case ignored.
SELECT record_id, patient_id_hash, CAST(length(patient_id_hash) AS INTEGER) AS hash_length FROM warehouse_vitals
WHERE NOT coalesce(regexp_full_match(lower(patient_id_hash), '[0-9a-f]{64}'), false)
