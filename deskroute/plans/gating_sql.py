"""DuckDB SQL reference query for :mod:`deskroute.plans.gating`."""

from deskroute.plans.releases_sql import RELEASE_TRAINING, USABLE_RELEASES
from deskroute.plans.shared_sql import cleaned, scored

_TEST_TICKETS = """(
WITH filed AS (SELECT model_version, id, description
        FROM model_releases JOIN incoming_tickets ON received_at <= released_at
        QUALIFY row_number() OVER (
            PARTITION BY model_version, id ORDER BY received_at DESC, message_id DESC) = 1),
    closed AS (SELECT model_version, ticket_id AS id, assignee
        FROM model_releases JOIN ticket_updates ON updated_at <= released_at
        QUALIFY row_number() OVER (
                PARTITION BY model_version, ticket_id ORDER BY updated_at DESC, update_id DESC) = 1
            AND closed_at IS NOT NULL AND assignee IS NOT NULL)
SELECT model_version AS judged, description, assignee
FROM filed JOIN closed USING (model_version, id) ANTI JOIN labeled_tickets USING (id))"""

_TEST_TICKETS_BY_MODEL = f"""(SELECT judged, assignee, model_version AS model, clean AS text
    FROM {cleaned(_TEST_TICKETS)} JOIN {USABLE_RELEASES} ON true)"""

GATED_RELEASE = f"""
WITH RECURSIVE tallies AS MATERIALIZED (
        SELECT judged, model, count(*) AS tickets, count(*) FILTER (assignee = choice) AS correct
        FROM {scored(_TEST_TICKETS_BY_MODEL, RELEASE_TRAINING)} GROUP BY ALL),
    candidates AS MATERIALIZED (
        SELECT model_version, row_number() OVER (ORDER BY age DESC) AS turn FROM {USABLE_RELEASES}),
    decisions AS (
        SELECT 0::BIGINT AS turn, NULL::BIGINT AS model_version, NULL::BIGINT AS incumbent_version,
            0::BIGINT AS test_tickets, 0::BIGINT AS new_correct, 0::BIGINT AS old_correct
        UNION ALL
        SELECT c.turn, c.model_version, d.serving, coalesce(n.tickets, 0), coalesce(n.correct, 0),
            coalesce(o.correct, 0)
        FROM (SELECT turn,
                if(new_correct >= old_correct, model_version, incumbent_version) AS serving
            FROM decisions) d
        JOIN candidates c ON c.turn = d.turn + 1
        LEFT JOIN tallies n ON n.judged = c.model_version AND n.model = c.model_version
        LEFT JOIN tallies o ON o.judged = c.model_version AND o.model = d.serving)
SELECT model_version, incumbent_version, test_tickets, new_correct AS candidate_correct,
    if(incumbent_version IS NULL, NULL, old_correct) AS incumbent_correct,
    new_correct >= old_correct AS promoted
FROM decisions WHERE turn > 0"""
