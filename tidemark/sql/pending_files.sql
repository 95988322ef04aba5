-- Order files whose first arrival is on or after 2026-07-01, with their line counts.
WITH files AS (SELECT file_path, min(arrived_at) AS a, count(DISTINCT line_no) AS line_count FROM order_feed GROUP BY file_path)
SELECT file_path, line_count FROM files WHERE a >= TIMESTAMP '2026-07-01 00:00:00'
