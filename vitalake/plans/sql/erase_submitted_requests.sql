-- Per submitted request: its status after the erasure, and the rows erased, credited to the earliest request of a patient.
WITH requests AS (
    SELECT request_id, sha256(any_value(patient_id) || 'fixture-salt-0123456789abcdef-0123456789') AS patient_id_hash,
           any_value(submitted_at) AS submitted_at
    FROM erasure_submissions GROUP BY request_id
),
carried_out AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id_hash ORDER BY submitted_at NULLS LAST, request_id) AS turn
    FROM requests WHERE length(request_id) > 0 AND patient_id_hash IS NOT NULL
)
SELECT r.request_id, CASE WHEN o.request_id IS NULL THEN 'APPROVED' ELSE 'COMPLETED' END AS status,
       CAST(coalesce(c.p, 0) AS INTEGER) AS partitions_affected, coalesce(c.n, 0) AS curated_rows_deleted,
       coalesce(w.n, 0) AS warehouse_rows_deleted
FROM requests r
LEFT JOIN carried_out o ON o.request_id = r.request_id
LEFT JOIN (SELECT patient_id_hash, count(*) AS n, count(DISTINCT (year, month, day)) AS p FROM curated_vitals GROUP BY 1) c
    ON c.patient_id_hash = o.patient_id_hash AND o.turn = 1
LEFT JOIN (SELECT patient_id_hash, count(*) AS n FROM warehouse_vitals GROUP BY 1) w
    ON w.patient_id_hash = o.patient_id_hash AND o.turn = 1
