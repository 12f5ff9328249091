-- Five-minute windows whose mean erasure duration is above 120 seconds.
-- Times are returned as UTC timestamps without a zone.
SELECT timezone('UTC', "window_start") AS "window_start", timezone('UTC', "window_end") AS "window_end", "mean_duration" FROM (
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
state AS (
    SELECT request_id,
        arg_max(patient_id_hash, seq) FILTER (WHERE has_new) AS patient_id_hash,
        arg_max(status, seq) FILTER (WHERE has_new) AS status,
        CASE WHEN regexp_full_match(arg_max(requested_at_text, seq) FILTER (WHERE has_new), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(arg_max(requested_at_text, seq) FILTER (WHERE has_new), '(Z|[+-]\d{2}:\d{2})$') THEN arg_max(requested_at_text, seq) FILTER (WHERE has_new) ELSE arg_max(requested_at_text, seq) FILTER (WHERE has_new) || 'Z' END AS TIMESTAMPTZ) END AS requested_at,
        CASE WHEN regexp_full_match(arg_max(updated_at_text, seq) FILTER (WHERE has_new), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(arg_max(updated_at_text, seq) FILTER (WHERE has_new), '(Z|[+-]\d{2}:\d{2})$') THEN arg_max(updated_at_text, seq) FILTER (WHERE has_new) ELSE arg_max(updated_at_text, seq) FILTER (WHERE has_new) || 'Z' END AS TIMESTAMPTZ) END AS updated_at,
        CASE WHEN regexp_full_match(arg_max(completed_at_text, seq) FILTER (WHERE completed_at_text IS NOT NULL), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(arg_max(completed_at_text, seq) FILTER (WHERE completed_at_text IS NOT NULL), '(Z|[+-]\d{2}:\d{2})$') THEN arg_max(completed_at_text, seq) FILTER (WHERE completed_at_text IS NOT NULL) ELSE arg_max(completed_at_text, seq) FILTER (WHERE completed_at_text IS NOT NULL) || 'Z' END AS TIMESTAMPTZ) END AS completed_at,
        arg_max(error_message, seq) FILTER (WHERE error_message IS NOT NULL) AS error_message,
        arg_max(audit_log, seq) FILTER (WHERE audit_log IS NOT NULL) AS audit_log,
        coalesce(arg_max(event_name, seq) = 'REMOVE', false) AS removed
    FROM events WHERE request_id IS NOT NULL
    GROUP BY request_id
),
outcomes AS (
    SELECT request_id, status, updated_at AS finished_at,
        CASE WHEN status = 'COMPLETED' THEN TRY_CAST(json_extract(audit_log, '$.duration_seconds') AS DOUBLE) END AS duration_seconds,
        (SELECT TRY_CAST(json_extract(s, '$.partitions_found') AS INTEGER)
           FROM (SELECT unnest(CAST(json_extract(audit_log, '$.steps') AS JSON[])) AS s)
          WHERE json_extract_string(s, '$.step') = 'find_partitions' LIMIT 1) AS partitions_affected,
        (SELECT TRY_CAST(json_extract(s, '$.rows_deleted') AS BIGINT)
           FROM (SELECT unnest(CAST(json_extract(audit_log, '$.steps') AS JSON[])) AS s)
          WHERE json_extract_string(s, '$.step') = 'warehouse_delete' LIMIT 1) AS rows_deleted,
        error_message
    FROM state WHERE NOT removed AND status IN ('COMPLETED', 'FAILED')
)
SELECT * FROM (
    SELECT to_timestamp(floor(epoch_us(finished_at) / 300e6) * 300) AS window_start, to_timestamp(floor(epoch_us(finished_at) / 300e6) * 300) + INTERVAL 300 SECOND AS window_end, avg(duration_seconds) AS mean_duration
    FROM outcomes WHERE duration_seconds IS NOT NULL GROUP BY 1, 2
) WHERE mean_duration > 120
) AS result
