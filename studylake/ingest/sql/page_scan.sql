SELECT run_id, page_no,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN envelope IS NULL THEN 'unreadable'
        WHEN json_array_length(envelope, '$.studies') > 0 THEN 'ok'
        ELSE 'empty'
    END AS page_state,
    coalesce(json_array_length(envelope, '$.studies'), 0)::BIGINT AS record_count,
    envelope ->> '$.nextPageToken' AS next_page_token
FROM page_envelopes
