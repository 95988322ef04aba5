-- Lateness of order and status lines relative to their event time.
WITH ol AS (SELECT DISTINCT order_timestamp AS t, file_path, line_no, arrived_at FROM order_feed),
sl AS (SELECT DISTINCT status_timestamp AS t, file_path, line_no, arrived_at FROM status_feed),
ev AS (
    SELECT 'order_feed' AS feed, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP) END AS event_at, arrived_at FROM ol
    UNION ALL
    SELECT 'status_feed' AS feed, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP) END AS event_at, arrived_at FROM sl
), l AS (
    SELECT feed, event_at, date_sub('second', event_at, arrived_at) AS lateness FROM ev WHERE event_at IS NOT NULL
)
SELECT feed, CAST(event_at AS DATE) AS event_date, count(*) AS lines,
       count(*) FILTER (WHERE lateness > 86400) AS late_lines, max(lateness) AS max_lateness_seconds
FROM l GROUP BY ALL
