-- The spelling of `raw_json` is open, so compare it as a JSON value.
SELECT run_id, page_no, (place - 1)::INTEGER AS pos,
    element ->> '$.protocolSection.identificationModule.nctId' AS nct_id,
    CASE WHEN json_type(element) = 'OBJECT' THEN element::VARCHAR END AS raw_json
FROM (
    SELECT run_id, page_no, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT run_id, page_no, envelope -> '$.studies[*]' AS elements FROM page_envelopes)
)
