"""DuckDB SQL equivalents of the final results of :mod:`deskroute.streaming.monitoring`."""

from deskroute.plans.shared_sql import DISTINCT_MESSAGES, routed, utc_date_trunc

STREAM_ASSIGNEE_LOAD = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_at, 'UTC') AS hour_start, choice AS assignee,
    count(*) AS messages, count(*) FILTER (probability < 0.9) AS unsure,
    avg(probability) AS mean_probability
FROM {routed(DISTINCT_MESSAGES)} GROUP BY ALL"""

STREAM_REPORTER_BURSTS = f"""
WITH paused AS (SELECT *, epoch_us(received_at) - epoch_us(lag(received_at)
            OVER (PARTITION BY reporter, choice ORDER BY received_at)) AS pause
        FROM {routed(DISTINCT_MESSAGES)} WHERE reporter IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (pause > 24 * 3600000000)
        OVER (PARTITION BY reporter, choice ORDER BY received_at) AS burst FROM paused)
SELECT reporter, choice AS assignee, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS messages, min(probability) AS min_probability
FROM numbered GROUP BY reporter, choice, burst HAVING count(*) >= 2"""

STREAM_ROUTING_ACCURACY = f"""
WITH verdicts AS (
    SELECT message_id, received_at, choice,
        first(u.assignee ORDER BY updated_at, update_id) AS verdict
    FROM {routed(DISTINCT_MESSAGES)} LEFT JOIN ticket_updates u
        ON ticket_id = id AND u.closed_at IS NOT NULL AND u.assignee IS NOT NULL
        AND epoch_us(updated_at) - epoch_us(received_at) BETWEEN 0 AND 336 * 3600000000
    GROUP BY ALL)
SELECT {utc_date_trunc("day", "received_at")} AS received_day, count(*) AS messages, count(verdict) AS judged,
    count(*) FILTER (verdict = choice) AS correct, correct / nullif(judged, 0) AS accuracy
FROM verdicts GROUP BY received_day"""
