"""DuckDB reference queries for the deterministic results of :mod:`deskroute.plans.routing`."""

from deskroute.plans.evaluation_sql import GRID_SEARCH
from deskroute.plans.shared_sql import TICKET_COLUMNS, TRAINING, cleaned, routed, scored

ROUTE_TICKETS = f"""
SELECT message_id, {TICKET_COLUMNS}, probability
FROM (SELECT * REPLACE (choice AS assignee) FROM {routed("incoming_tickets")})"""

LOAD_MODEL_AND_ROUTE = f"""
SELECT message_id, id, 'naive-bayes' AS model_name, assignee, probability FROM ({ROUTE_TICKETS})"""

_TUNED = scored(
    f"(SELECT *, clean AS text FROM {cleaned('incoming_tickets')}, best)",
    f"(SELECT model, id, assignee, description AS text FROM {TRAINING}, best)",
    width="model.width",
    smoothing="model.smoothing",
)

ROUTE_WITH_BEST_MODEL = f"""
WITH best AS MATERIALIZED (
    SELECT struct_pack(width := coalesce(max(width), 10000),
        smoothing := coalesce(max(smoothing), 1.0)) AS model
    FROM ({GRID_SEARCH}) WHERE is_best)
SELECT message_id, id, choice AS assignee, probability, model.width AS width,
    model.smoothing AS smoothing
FROM {_TUNED}"""
