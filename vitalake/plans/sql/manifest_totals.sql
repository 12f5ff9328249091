-- Overall lake totals.
SELECT count(DISTINCT patient_id_hash) AS patients, count(*) AS records, count(DISTINCT d) AS partitions,
       min(d) AS first_date, max(d) AS last_date
FROM (SELECT patient_id_hash, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d FROM curated_vitals)
