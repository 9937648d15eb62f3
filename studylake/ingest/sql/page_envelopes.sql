-- Each distinct page, with its body as JSON if it was answered with an object.
SELECT * EXCLUDE (body),
    CASE WHEN http_status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
        THEN TRY_CAST(body AS JSON) END AS envelope
FROM (SELECT DISTINCT * FROM api_pages)
