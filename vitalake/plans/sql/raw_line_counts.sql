-- Non-blank landed lines per calendar day of 2024-01-01 to 2024-03-31.
SELECT strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day,
       coalesce(n, 0) AS non_blank_lines
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS d) days
LEFT JOIN (
    SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d,
           count(*) FILTER (WHERE regexp_replace(line, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '') AS n
    FROM vital_lines GROUP BY ALL
) c USING (d)
