-- Approved inserts with a usable id and a well-formed pseudonym.
-- Times are returned as UTC timestamps without a zone.
SELECT "request_id", "patient_id_hash", timezone('UTC', "requested_at") AS "requested_at", "seq" FROM (
WITH first_delivery AS (
    SELECT seq, payload FROM (
        SELECT seq, payload, row_number() OVER (PARTITION BY seq ORDER BY received_at, payload) AS rn
        FROM request_feed
    ) WHERE rn = 1
),
records AS (
    SELECT seq, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS r FROM first_delivery
),
events AS (
    SELECT seq,
        json_extract_string(r, '$.eventName') AS event_name,
        to_timestamp(CAST(json_extract(r, '$.dynamodb.ApproximateCreationDateTime') AS DOUBLE)) AS created_at,
        coalesce(json_extract_string(r, '$.dynamodb.NewImage.request_id.S'), json_extract_string(r, '$.dynamodb.OldImage.request_id.S')) AS request_id,
        json_extract_string(r, '$.dynamodb.NewImage.patient_id_hash.S') AS patient_id_hash,
        json_extract_string(r, '$.dynamodb.NewImage.status.S') AS status,
        json_extract_string(r, '$.dynamodb.OldImage.status.S') AS old_status,
        CASE WHEN regexp_full_match(json_extract_string(r, '$.dynamodb.NewImage.requested_at.S'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(r, '$.dynamodb.NewImage.requested_at.S'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(r, '$.dynamodb.NewImage.requested_at.S') ELSE json_extract_string(r, '$.dynamodb.NewImage.requested_at.S') || 'Z' END AS TIMESTAMPTZ) END AS requested_at,
        json_extract(r, '$.dynamodb.NewImage') IS NOT NULL AS has_new,
        json_extract_string(r, '$.dynamodb.NewImage.updated_at.S') AS updated_at_text,
        json_extract_string(r, '$.dynamodb.NewImage.requested_at.S') AS requested_at_text,
        json_extract_string(r, '$.dynamodb.NewImage.completed_at.S') AS completed_at_text,
        json_extract_string(r, '$.dynamodb.NewImage.error_message.S') AS error_message,
        json_extract_string(r, '$.dynamodb.NewImage.audit_log.S') AS audit_log
    FROM records
),
actionable AS (
    SELECT request_id, arg_min(patient_id_hash, seq) AS patient_id_hash, arg_min(requested_at, seq) AS requested_at, min(seq) AS seq
    FROM events
    WHERE event_name = 'INSERT' AND status = 'APPROVED' AND coalesce(length(request_id) > 0, false)
      AND coalesce(regexp_full_match(patient_id_hash, '[0-9a-f]{64}'), false)
    GROUP BY request_id
)
SELECT request_id, patient_id_hash, requested_at, seq FROM actionable
) AS result
