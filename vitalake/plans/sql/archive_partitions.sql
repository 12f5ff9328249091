-- Lake partitions at least 90 days old at 2024-04-15, with their rows.
SELECT year, month, day, count(*) AS rows FROM curated_vitals
WHERE date_diff('day', make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)), DATE '2024-04-15') >= 90
GROUP BY ALL
