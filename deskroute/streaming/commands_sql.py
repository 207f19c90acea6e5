"""DuckDB SQL equivalent of the final result of :mod:`deskroute.streaming.commands`."""

from deskroute.plans.shared_sql import TRAINING

STREAM_BUILD_COMMANDS = f"""
WITH ordered AS (SELECT *, row_number() OVER (ORDER BY sent_at, command_id) AS turn
        FROM (SELECT DISTINCT * FROM build_commands)),
    chosen AS (SELECT *, (SELECT first(body ORDER BY turn DESC)
            FROM (SELECT 0 AS turn, 'naive-bayes' AS body
                UNION ALL SELECT turn, body FROM ordered WHERE kind = 'Algorithm')
            WHERE turn <= own.turn) AS algorithm
        FROM ordered own),
    tried AS (SELECT *, coalesce(EXISTS {TRAINING}
            AND algorithm IN ('naive-bayes', 'decision-tree', 'random-forest', 'one-vs-rest')
            AND (kind = 'Build'
                OR kind = 'ManualBuildModel' AND regexp_full_match(body, '[0-9]{{1,18}}')),
            false) AS built
        FROM chosen),
    served AS (SELECT *, CASE WHEN built THEN command_id
            WHEN kind = 'Load' THEN (SELECT arg_max(command_id, turn) FROM tried
                WHERE built AND algorithm = own.body AND turn < own.turn) END AS serves
        FROM tried own)
SELECT command_id,
    CASE WHEN kind = 'Algorithm' THEN 'selected' WHEN built THEN 'built'
        WHEN serves IS NOT NULL THEN 'loaded'
        WHEN kind IN ('Build', 'ManualBuildModel', 'Load') THEN 'failed'
        ELSE 'ignored' END AS outcome,
    algorithm, last_value(serves IGNORE NULLS) OVER (ORDER BY turn) AS serving_build,
    CASE WHEN built AND kind = 'ManualBuildModel' THEN body::BIGINT END AS session_id
FROM served"""
