-- First ten warehouse rows by record id, then load time.
-- Times are returned as UTC timestamps without a zone.
SELECT "record_id", "patient_id_hash", timezone('UTC', "timestamp") AS "timestamp", "event_type", "heart_rate", "blood_pressure_systolic", "blood_pressure_diastolic", "temperature_celsius", "oxygen_saturation", "source", "version", "is_test", timezone('UTC', "processed_at") AS "processed_at", "year", "month", "day", timezone('UTC', "loaded_at") AS "loaded_at" FROM (
SELECT * FROM warehouse_vitals ORDER BY record_id, loaded_at LIMIT 10
) AS result
ORDER BY record_id, loaded_at
