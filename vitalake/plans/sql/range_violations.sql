-- Warehouse heart rates outside 0 to 300.
SELECT count(*) AS total_rows, count(*) FILTER (WHERE heart_rate < 0) AS below_minimum,
       count(*) FILTER (WHERE heart_rate > 300) AS above_maximum FROM warehouse_vitals
