-- Warehouse record ids occurring more than once.
SELECT record_id, count(*) AS copies FROM warehouse_vitals GROUP BY record_id HAVING count(*) > 1
