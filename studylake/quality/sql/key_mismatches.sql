SELECT id, source, nct_id, payload_key,
    CASE
        WHEN payload_key IS NULL THEN 'missing'
        WHEN translate(trim(payload_key, ' '), upper(letters), letters)
            = translate(trim(nct_id, ' '), upper(letters), letters) THEN 'spelling'
        ELSE 'different'
    END AS mismatch
FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters FROM parsed_versions)
WHERE payload_key IS DISTINCT FROM nct_id
