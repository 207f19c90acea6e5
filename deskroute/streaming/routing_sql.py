"""DuckDB reference SQL for the deterministic results of :mod:`deskroute.streaming.routing`."""

from deskroute.plans.releases_sql import SERVED_TICKETS, USABLE_RELEASES
from deskroute.plans.routing_sql import ROUTE_TICKETS
from deskroute.plans.shared_sql import TICKET_COLUMNS

STREAM_ROUTE_TICKETS = ROUTE_TICKETS

STREAM_MODEL_SWAP = f"""
SELECT message_id, id, model AS model_version, choice AS assignee, probability
FROM {SERVED_TICKETS}"""

STREAM_NO_MODEL = f"""
SELECT message_id, {TICKET_COLUMNS}, 0::DOUBLE AS probability FROM incoming_tickets
WHERE NOT EXISTS (SELECT * FROM {USABLE_RELEASES} WHERE released_at <= received_at)"""
