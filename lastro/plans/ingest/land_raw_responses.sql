-- Each reply with its size, number of records and verdict.
SELECT reply.response_id, reply.entity_set, reply.fetched_at::DATE AS snapshot_date, strlen(body) AS body_bytes,
    CASE
        WHEN reply.http_status != 200 THEN 'http_error'
        WHEN usable.records IS NULL THEN 'malformed'
        WHEN len(usable.records) = 0 THEN 'empty'
        WHEN len(usable.records) >= reply.row_cap THEN 'capped'
        ELSE 'ok'
    END AS verdict,
    len(usable.records) AS records
FROM feed_responses AS reply
LEFT JOIN {{ usable_replies }} AS usable USING (response_id)
