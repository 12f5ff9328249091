-- Warehouse rows whose pseudonym starts like a raw patient id.
SELECT record_id, patient_id_hash, year, month, day FROM warehouse_vitals
WHERE starts_with(patient_id_hash, 'patient') OR starts_with(patient_id_hash, 'P-')
