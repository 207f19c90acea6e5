"""DuckDB SQL equivalents of the queries in :mod:`deskroute.plans.corpus`."""

from deskroute.plans.shared_sql import (
    CLOSURES,
    LATEST_MESSAGES,
    SINGLE_MODEL_TRAINING,
    CLEANING_RULES,
    TICKET_COLUMNS,
    cleaned,
    scored,
)

VALIDATE_TRAINING_CORPUS = f"""
WITH spelled AS (SELECT *, {CLEANING_RULES["lowercase"].format("trim(assignee, ' ')")} AS plain,
        count(*) OVER (PARTITION BY assignee) AS uses FROM labeled_tickets),
    compared AS (SELECT *,
        first(assignee) OVER (PARTITION BY plain ORDER BY uses DESC, assignee) AS usual
        FROM spelled)
SELECT id, finding, assignee, assignee IS NOT NULL AS used FROM (
    SELECT *, 'null_assignee' AS finding FROM compared WHERE assignee IS NULL
    UNION ALL SELECT *, 'null_description' FROM compared WHERE description IS NULL
    UNION ALL SELECT *, 'blank_assignee' FROM compared WHERE plain = ''
    UNION ALL SELECT *, 'variant_assignee' FROM compared WHERE plain <> '' AND assignee <> usual)"""

_CLOSED_TICKET = """t.id, t.reporter, c.assignee, c.assignee_name, t.created_at, c.closed_at,
    c.status, t.priority, t.title, t.description, c.resolution"""

MERGE_CLOSED_TICKETS = f"""
WITH c AS {CLOSURES}
SELECT {TICKET_COLUMNS}, 'kept' AS merge_action FROM labeled_tickets ANTI JOIN c ON id = ticket_id
UNION ALL SELECT {_CLOSED_TICKET}, 'updated' FROM labeled_tickets t JOIN c ON id = ticket_id
UNION ALL SELECT {_CLOSED_TICKET}, 'inserted' FROM {LATEST_MESSAGES} t JOIN c ON id = ticket_id
    WHERE id NOT IN (SELECT id FROM labeled_tickets)"""

RETRAIN_AND_REROUTE = f"""
WITH corpora AS (SELECT * FROM {SINGLE_MODEL_TRAINING} UNION ALL
        SELECT 1, id, assignee, description FROM ({MERGE_CLOSED_TICKETS})
        WHERE assignee IS NOT NULL),
    untouched AS (SELECT id, unnest([0, 1]) AS model, clean AS text FROM {cleaned(LATEST_MESSAGES)}
        WHERE id NOT IN (SELECT ticket_id FROM ticket_updates)),
    sides AS {scored("untouched", "corpora")}
SELECT n.id, o.choice AS old_assignee, n.choice AS assignee, n.probability,
    o.choice IS DISTINCT FROM n.choice AS moved
FROM sides n LEFT JOIN sides o ON o.id = n.id AND o.model = 0 WHERE n.model = 1"""
