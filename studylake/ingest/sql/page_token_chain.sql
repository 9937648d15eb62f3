-- Walks of every length up to the number of a run's pages; the shortest to each page counts.
WITH RECURSIVE links AS (
    SELECT run_id, page_no, nullif(page_token, '') AS asked_with,
        envelope ->> '$.nextPageToken' AS returned,
        count(*) OVER (PARTITION BY run_id) AS run_pages
    FROM page_envelopes
), walks AS (
    SELECT run_id, page_no, returned, 1 AS steps FROM links WHERE asked_with IS NULL
    UNION
    SELECT links.run_id, links.page_no, links.returned, steps + 1
    FROM walks JOIN links ON links.run_id = walks.run_id AND asked_with = walks.returned
    WHERE steps < run_pages
)
SELECT run_id, page_no, min(steps) AS chain_position,
    min(steps) IS NOT DISTINCT FROM page_no AS in_order
FROM links LEFT JOIN walks USING (run_id, page_no)
GROUP BY run_id, page_no
