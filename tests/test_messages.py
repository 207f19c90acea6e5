"""Tests for broker message parsing. The corrupt payloads are synthetic."""

import json
import re
from datetime import UTC, datetime

from pyspark.sql.types import StructType

from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.cleaning import StopList
from deskroute.operators.messages import parse_ticket_messages
from deskroute.plans.intake import IntakeTable, conform_tickets
from deskroute.plans.routing_sql import ROUTE_TICKETS
from deskroute.schemas import TICKET_SCHEMA, TICKET_MESSAGE_SCHEMA
from deskroute.sources.broker import from_kafka_records, to_kafka_records
from deskroute.streaming.replies import build_responses, stream_route_messages
from tests.awkward import ticket
from tests.support import assert_same_rows, at, make_df, rows_of, run_sql, write_tables

INVALID_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        "{'id': 1}",
    ),
    *(
        '{"id": 1} x',
        '{"id": 1}]',
        '{"id": 1}}',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
    ),
    *(
        '{"id": 1,}',
        '{"id": 01}',
        '{"x": NaN}',
        '{"title": "a\tb"}',
        '{"x": "\\q"}',
        "{id: 1}",
    ),
]
INVALID_IDS = [
    '"7"',
    '""',
    "1.0",
    "1e3",
    "true",
    "[1]",
    '{"a": 1, "a": 2}',
    str(2**63),
    "9" * 50,
]
INVALID_TIMESTAMPS = [
    *("", "yesterday", "2024-07-01", "2024-07-01T10:00:00", "2024-07-01 10:00:00Z"),
    *("2024-02-30T10:00:00Z", "2024-07-01T25:00:00Z", "2024-07-01T10:00:00+30:00"),
    *("2024-07-01T10:00:00Z\n", 1719828000, False),
]
VALID_TIMESTAMPS = [
    *(
        "2024-07-01T10:00Z",
        "2024-07-01T10:00:01-03:30",
        "2024-02-29T23:59:59.123456789+07:00",
    ),
    *(
        "2024-07-01T10:00:01,5+0700",
        "2024-07-01T10:00+07",
        "1969-12-31T23:59:59.999999Z",
    ),
]


def make_new_ticket_messages(payloads):
    return [
        {
            "message_id": index,
            "received_at": at(hours=1),
            "kind": "NewTicket",
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def conform_payloads(spark, payloads):
    messages_df = make_df(
        spark, make_new_ticket_messages(payloads), TICKET_MESSAGE_SCHEMA
    )
    return rows_of(parse_ticket_messages(messages_df).orderBy("message_id"))


def reference_conform(message: dict) -> dict:
    def build_row(problem, fields):
        columns = {name: fields.get(name) for name in TICKET_SCHEMA.names}
        return {"message_id": message["message_id"], **columns, "problem": problem}

    try:
        payload_items = json.loads(message["payload"]).items()
    except (AttributeError, TypeError, ValueError):
        return build_row("bad_payload", {})
    fields = {
        re.sub("([A-Z])", r"_\1", key).lower(): value for key, value in payload_items
    }
    if type(fields.get("id")) not in (int, type(None)):
        return build_row("bad_id", {})
    try:
        for name in ("created_at", "closed_at"):
            if fields.get(name) is not None:
                fields[name] = datetime.fromisoformat(fields[name]).astimezone(UTC)
    except ValueError:
        return build_row("bad_time", {})
    fields["created_at"] = fields.get("created_at") or message["received_at"]
    return build_row(None, fields)


def expected_tickets(data_dir):
    messages = run_sql(
        "SELECT * FROM ticket_messages WHERE kind = 'NewTicket'", data_dir
    )
    return [reference_conform(message) for message in rows_of(messages)]


def test_invalid_messages_report_first_error_and_have_null_ticket_fields(spark):
    cases = dict.fromkeys(INVALID_PAYLOADS, "bad_payload")
    cases |= {
        f'{{"title": "t", "id": {value}, "closedAt": "x"}}': "bad_id"
        for value in INVALID_IDS
    }
    for key in ("createdAt", "closedAt"):
        cases |= {
            json.dumps({"id": 1, key: value}): "bad_time"
            for value in INVALID_TIMESTAMPS
        }
    rows = conform_payloads(spark, cases)
    assert {row["payload"]: row["problem"] for row in rows} == cases
    assert all(row[name] is None for row in rows for name in TICKET_SCHEMA.names)


def test_parses_iso_timestamps_with_offsets(spark):
    rows = conform_payloads(
        spark, [json.dumps({"closedAt": value}) for value in VALID_TIMESTAMPS]
    )
    assert [row["closed_at"] for row in rows] == [
        datetime.fromisoformat(v) for v in VALID_TIMESTAMPS
    ]
    assert {row["created_at"] for row in rows} == {at(hours=1)}


def test_parses_json_key_and_value_edge_cases(spark):
    payload = """ {"id": 5, "id": -9223372036854775808, "ID": "x", "assignee_name": "no",
        "assigneeName": "", "status": "a", "status": null, "priority": 3, "extra": {"id": []},
        "title": {"b": [1, true], "a": null}, "description": " \\u00e9\\n\\"q\\" "}\n"""
    (row,) = conform_payloads(spark, [payload])
    assert (row["problem"], row["id"]) == (None, -(2**63))
    assert (row["assignee_name"], row["status"], row["priority"]) == ("", None, "3")
    assert (row["title"], row["description"]) == ('{"b":[1,true],"a":null}', ' é\n"q" ')


def test_long_numbers_in_text_fields_preserve_precision(spark):
    long_decimal = "12345678901234567890.123"
    values = [long_decimal, "1e400", "-1E-400", "0.12345678901234567", "9" * 50, "2.5"]
    values += [
        f'{{"a":[{long_decimal},"x, {long_decimal}]",1e999],"b\\"":-{long_decimal}}}'
    ]
    long_status = f'{"x" * 100_000} \\" : {long_decimal}, '
    payloads = [
        f'{{"id": {2**63 - 1}, "status": "{long_status}", "title" : {v} }}'
        for v in values
    ]
    rows = conform_payloads(spark, payloads)
    assert [row["title"] for row in rows] == values
    assert {(row["id"], row["status"]) for row in rows} == {
        (2**63 - 1, json.loads(f'"{long_status}"'))
    }


def test_conformed_table_matches_reference_parser(spark, data_dir):
    assert_same_rows(conform_tickets(spark, data_dir), expected_tickets(data_dir))


def test_intake_quarantines_raw_payload_and_stores_ancient_timestamps(spark, tmp_path):
    intake = IntakeTable(spark, str(tmp_path))
    payloads = ["{", '{"id": 1, "closedAt": "0001-01-01T00:00:00Z"}']
    intake.load(
        make_df(spark, make_new_ticket_messages(payloads), TICKET_MESSAGE_SCHEMA)
    )
    assert [(r["payload"], r["problem"]) for r in rows_of(intake.quarantine())] == [
        ("{", "bad_payload")
    ]
    (valid_ticket,) = rows_of(intake.tickets())
    assert valid_ticket["closed_at"] == datetime(1, 1, 1, tzinfo=UTC)


def test_replies_contain_routed_tickets(spark, data_dir, tmp_path):
    valid_tickets = [
        row for row in expected_tickets(data_dir) if row["problem"] is None
    ]
    training_tables = {
        name: rows_of(run_sql(f"SELECT * FROM {name}", data_dir))
        for name in ("labeled_tickets", "stop_words")
    }
    sql = f"""SELECT message_id, 'NewTicketWithProbability' AS kind, * EXCLUDE (message_id)
        FROM ({ROUTE_TICKETS})"""
    expected = run_sql(
        sql, write_tables(tmp_path, incoming_tickets=valid_tickets, **training_tables)
    )
    assert_same_rows(stream_route_messages(spark, data_dir), expected)


def test_kafka_records_produce_reply_and_quarantine_records(spark):
    def make_kafka_record(partition, offset, value, headers):
        metadata = {"partition": partition, "offset": offset, "timestamp": at(hours=1)}
        return {**metadata, "value": value, "headers": headers}

    new_ticket_headers = [
        {"key": "trace", "value": b"x"},
        {"key": "kind", "value": b"NewTicket"},
    ]
    rows = [
        make_kafka_record(0, 1, '{"id": 7, "title": "é"}'.encode(), new_ticket_headers),
        make_kafka_record(1, 1, b"{", new_ticket_headers),
        make_kafka_record(1, 2, b"{}", None),
        make_kafka_record(1, 3, b"{}", []),
    ]
    schema = StructType.fromDDL(
        "partition int, offset bigint, timestamp timestamp, value binary,"
        "headers array<struct<key: string, value: binary>>"
    )
    model = NaiveBayes().fit(
        make_df(spark, [ticket(1, "leak", "water")], TICKET_SCHEMA)
    )
    responses_df = to_kafka_records(
        build_responses(
            from_kafka_records(make_df(spark, rows, schema)), model, StopList()
        )
    )
    reply, quarantined = rows_of(responses_df.orderBy("key"))
    assert (reply["topic"], reply["key"]) == ("tickets.replies", "65536")
    assert reply["headers"] == [{"key": "kind", "value": b"NewTicketWithProbability"}]
    created_at = "2024-07-01T01:00:00.000000Z"
    expected_ticket = {
        "id": 7,
        "assignee": "water",
        "createdAt": created_at,
        "title": "é",
    }
    assert json.loads(reply["value"]) == {"ticket": expected_ticket, "probability": 1.0}
    assert (quarantined["topic"], quarantined["value"]) == ("tickets.quarantine", "{")
    assert quarantined["headers"][1] == {"key": "problem", "value": b"bad_payload"}
