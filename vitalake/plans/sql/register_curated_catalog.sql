-- Rows per lake partition as the registered table returns them.
SELECT year, month, day, count(*) AS rows FROM curated_vitals GROUP BY ALL
