-- Nulls in identifying and partition columns of lake and warehouse.
SELECT 'curated_vitals' AS table_name, 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS null_count FROM curated_vitals
UNION ALL
SELECT 'curated_vitals' AS table_name, 'patient_id_hash' AS column_name, count(*) FILTER (WHERE patient_id_hash IS NULL) AS null_count FROM curated_vitals
UNION ALL
SELECT 'curated_vitals' AS table_name, 'timestamp' AS column_name, count(*) FILTER (WHERE timestamp IS NULL) AS null_count FROM curated_vitals
UNION ALL
SELECT 'curated_vitals' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count FROM curated_vitals
UNION ALL
SELECT 'curated_vitals' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM curated_vitals
UNION ALL
SELECT 'curated_vitals' AS table_name, 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_count FROM curated_vitals
UNION ALL
SELECT 'warehouse_vitals' AS table_name, 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS null_count FROM warehouse_vitals
UNION ALL
SELECT 'warehouse_vitals' AS table_name, 'patient_id_hash' AS column_name, count(*) FILTER (WHERE patient_id_hash IS NULL) AS null_count FROM warehouse_vitals
UNION ALL
SELECT 'warehouse_vitals' AS table_name, 'timestamp' AS column_name, count(*) FILTER (WHERE timestamp IS NULL) AS null_count FROM warehouse_vitals
UNION ALL
SELECT 'warehouse_vitals' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count FROM warehouse_vitals
UNION ALL
SELECT 'warehouse_vitals' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM warehouse_vitals
UNION ALL
SELECT 'warehouse_vitals' AS table_name, 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_count FROM warehouse_vitals
