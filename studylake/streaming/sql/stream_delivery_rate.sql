SELECT source, date_trunc('hour', coalesce(sent_at, received_at)) AS window_start,
    count(*) AS delivery_count,
    count(*) FILTER (verdict = 'unreadable') AS unreadable_count,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_count
FROM judged_deliveries
GROUP BY ALL
