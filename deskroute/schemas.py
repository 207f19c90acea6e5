"""Schemas for ticket records and the related tables and feeds."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, INSTANT = StringType(), TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TICKET_BODY_FIELDS = {
    "reporter": TEXT,
    "assignee": TEXT,
    "assignee_name": TEXT,
    "created_at": INSTANT,
    "closed_at": INSTANT,
    "status": TEXT,
    "priority": TEXT,
    "title": TEXT,
    "description": TEXT,
    "resolution": TEXT,
}

TICKET_SCHEMA = make_schema(id=LONG, **_TICKET_BODY_FIELDS)
INCOMING_TICKET_SCHEMA = make_schema(
    message_id=LONG, received_at=INSTANT, id=LONG, **_TICKET_BODY_FIELDS
)
TICKET_MESSAGE_SCHEMA = make_schema(
    message_id=LONG, received_at=INSTANT, kind=TEXT, payload=TEXT
)
TICKET_UPDATE_SCHEMA = make_schema(
    update_id=LONG,
    updated_at=INSTANT,
    ticket_id=LONG,
    assignee=TEXT,
    assignee_name=TEXT,
    status=TEXT,
    closed_at=INSTANT,
    resolution=TEXT,
)
PAST_ROUTING_SCHEMA = make_schema(
    message_id=LONG,
    sent_at=INSTANT,
    ticket_id=LONG,
    ticket=make_schema(**_TICKET_BODY_FIELDS),
    probability=DOUBLE,
)
BUILD_COMMAND_SCHEMA = make_schema(
    command_id=LONG, sent_at=INSTANT, kind=TEXT, body=TEXT
)
MODEL_RELEASE_SCHEMA = make_schema(
    model_version=LONG, released_at=INSTANT, corpus_until=INSTANT
)
STOP_WORD_SCHEMA = make_schema(word=TEXT)
LEGACY_MODEL_SCHEMA = make_schema(model_id=LONG, model_name=TEXT, archive=BinaryType())
BUILD_LOG_SCHEMA = make_schema(id=LONG, seq=INT, entry=TEXT, value=DOUBLE, log=TEXT)

TABLE_SCHEMAS = {
    "labeled_tickets": TICKET_SCHEMA,
    "incoming_tickets": INCOMING_TICKET_SCHEMA,
    "ticket_messages": TICKET_MESSAGE_SCHEMA,
    "ticket_updates": TICKET_UPDATE_SCHEMA,
    "past_routings": PAST_ROUTING_SCHEMA,
    "build_commands": BUILD_COMMAND_SCHEMA,
    "model_releases": MODEL_RELEASE_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "legacy_models": LEGACY_MODEL_SCHEMA,
}
