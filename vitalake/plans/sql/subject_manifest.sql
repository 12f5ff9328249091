-- Per pseudonym in the lake: first and last arrival date, partitions and rows.
SELECT patient_id_hash, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS partition_count, count(*) AS records
FROM (SELECT patient_id_hash, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d FROM curated_vitals)
WHERE patient_id_hash IS NOT NULL GROUP BY patient_id_hash
