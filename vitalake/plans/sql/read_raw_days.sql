-- Landed lines of 2024-02-28, 2024-02-29 and 2024-04-01.
-- Times are returned as UTC timestamps without a zone.
SELECT "delivery_file", "line_no", timezone('UTC', "arrived_at") AS "arrived_at", "year", "month", "day", "line" FROM (
SELECT delivery_file, line_no, arrived_at, year, month, day, line FROM vital_lines
WHERE (year, month, day) IN (('2024', '02', '28'), ('2024', '02', '29'), ('2024', '04', '01'))
) AS result
