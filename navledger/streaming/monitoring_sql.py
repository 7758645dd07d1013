"""DuckDB SQL queries for the final results of :mod:`navledger.streaming.monitoring`."""

from navledger.plans.shared_sql import QUEUED_TASKS

STREAM_FETCH_HEALTH = """
SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour,
       if(ends_with(url_path, '/latest'), 'latest', 'history') AS endpoint, count(*) AS attempts,
       count(*) FILTER (http_status = 200) AS ok, count(*) - count(http_status) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       attempts - ok - timeouts - throttled AS errors, avg(elapsed_ms) AS mean_ms,
       max(elapsed_ms) AS max_ms
FROM nav_responses GROUP BY 1, 2, 3
"""

STREAM_TASK_LATENCY = f"""
WITH {QUEUED_TASKS}
SELECT message_id, q.url_path, response_id,
       (epoch_us(requested_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds
FROM queued q LEFT JOIN nav_responses r ON r.url_path = q.url_path AND http_status = 200
    AND requested_at BETWEEN sent_at AND sent_at + INTERVAL 86400 SECONDS
WHERE scheme_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY requested_at, response_id) = 1
"""
