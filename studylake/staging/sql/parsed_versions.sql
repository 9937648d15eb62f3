-- Every stored version with its fields, its valid dates and its place in the study's history.
WITH dated AS (
    SELECT raw.*, document.* EXCLUDE (text),
        [
            TRY_CAST(replace(regexp_extract(
                day, '(?s)^ *(\d{4}[-/]\d{1,2}[-/]\d{1,2})([T ]\d\d:.*| *)$', 1
            ), '/', '-') AS DATE)
            FOR day IN [start_date, completion_date]
        ] AS days
    FROM raw_studies AS raw
    LEFT JOIN parsed_documents AS document ON document.text = raw.raw_json
)
SELECT * EXCLUDE (days),
    days[1] AS start_day,
    days[2] AS completion_day,
    12 * (year(days[2]) - year(days[1])) + month(days[2]) - month(days[1]) AS duration_months,
    row_number() OVER history AS version_no,
    lag(id) OVER history AS previous_id,
    lead(ingested_at) OVER history AS replaced_at
FROM dated
WINDOW history AS (PARTITION BY nct_id ORDER BY ingested_at, id)
