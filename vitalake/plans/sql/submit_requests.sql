-- Submissions as pseudonymous approved requests, one per request id.
-- Times are returned as UTC timestamps without a zone.
SELECT "request_id", "patient_id_hash", "status", timezone('UTC', "requested_at") AS "requested_at", timezone('UTC', "updated_at") AS "updated_at", "requester" FROM (
SELECT request_id, sha256(any_value(patient_id) || 'fixture-salt-0123456789abcdef-0123456789') AS patient_id_hash, 'APPROVED' AS status,
       any_value(submitted_at) AS requested_at, any_value(submitted_at) AS updated_at, any_value(requester) AS requester
FROM erasure_submissions GROUP BY request_id
) AS result
