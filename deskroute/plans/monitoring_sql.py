"""DuckDB SQL reference queries for :mod:`deskroute.plans.monitoring`."""

from deskroute.plans.shared_sql import LABELS, DISTINCT_MESSAGES, routed, utc_date_trunc

ASSIGNEE_OVERRIDES = f"""
SELECT assignee AS given_assignee, choice AS routed_assignee, assignee <> choice AS overridden,
    count(*) AS messages, avg(probability) AS mean_probability,
    count(assignee_name) FILTER (assignee <> choice) AS stale_names
FROM {routed(DISTINCT_MESSAGES)} WHERE assignee <> '' GROUP BY assignee, choice"""

EDIT_REROUTES = f"""
WITH sent AS (SELECT *, count(*) OVER (PARTITION BY id) AS versions,
        row_number() OVER (PARTITION BY id ORDER BY received_at, message_id) AS version
    FROM {routed(DISTINCT_MESSAGES)})
SELECT a.choice AS first_assignee, z.choice AS latest_assignee, a.choice <> z.choice AS moved,
    count(*) AS tickets, avg(a.probability) AS mean_first_probability,
    avg(z.probability) AS mean_latest_probability
FROM sent a JOIN sent z USING (id)
WHERE a.version = 1 AND z.version = z.versions AND a.description IS DISTINCT FROM z.description
GROUP BY a.choice, z.choice"""

ROUTING_DRIFT = f"""
WITH sent AS (SELECT {utc_date_trunc("week", "received_at")} AS week_start, choice AS assignee, probability
        FROM {routed(DISTINCT_MESSAGES)}),
    shares AS (SELECT assignee, tickets / sum(tickets) OVER () AS training_share FROM {LABELS})
SELECT week_start, assignee, count(probability) AS messages, messages / total AS routed_share,
    training_share, routed_share / training_share AS share_ratio,
    avg(probability) AS mean_probability
FROM (SELECT week_start, count(*) AS total FROM sent GROUP BY ALL) JOIN shares ON true
LEFT JOIN sent USING (week_start, assignee) GROUP BY week_start, assignee, total, training_share"""

REPORTER_ROUTING_PROFILE = f"""
WITH sent AS (SELECT *, count(*) OVER (PARTITION BY reporter, choice) AS alike
    FROM {routed(DISTINCT_MESSAGES)} WHERE reporter IS NOT NULL)
SELECT reporter, count(*) AS messages, count(DISTINCT id) AS tickets,
    count(*) FILTER (clean = '') AS wordless, count(DISTINCT choice) AS assignees,
    first(choice ORDER BY alike DESC, choice) AS main_assignee,
    list(probability ORDER BY probability)[(count(*) + 1) // 2] AS median_probability
FROM sent GROUP BY reporter"""
