"""JSON parsing and serialization of tickets and routing replies for the message broker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    isnull,
    left,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from deskroute.schemas import DOUBLE, INSTANT, TEXT, TICKET_SCHEMA, make_schema

NEW_TICKET = "NewTicket"
REPLY = "NewTicketWithProbability"

# Map ticket column names to JSON keys.
_CAMEL_CASE = {
    "assignee_name": "assigneeName",
    "created_at": "createdAt",
    "closed_at": "closedAt",
}
_JSON_KEYS = {name: _CAMEL_CASE.get(name, name) for name in TICKET_SCHEMA.names}
_TIMESTAMP_COLUMNS = [
    field.name for field in TICKET_SCHEMA if field.dataType == INSTANT
]
_TEXT_KEYS = [
    _JSON_KEYS[field.name] for field in TICKET_SCHEMA if field.dataType == TEXT
]

# Read fields as strings and validate later. The id keeps its JSON type so the string "7" is rejected.
_RAW_TICKET_SCHEMA = make_schema(
    **dict.fromkeys(_JSON_KEYS.values(), TEXT) | {"id": VariantType()}
)
_WIRE_TICKET_SCHEMA = make_schema(
    **{_JSON_KEYS[field.name]: field.dataType for field in TICKET_SCHEMA}
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark writes timestamps with only millisecond precision by default.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"

# Matches a JSON number with more than 15 digits or an exponent of at least three digits.
_LONG_NUMBER = (
    r"(?<=[\s:,\[])(?=-?[\d.]{16}|-?[\d.]++[eE][+-]?\d{3})"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_UP_TO_LONG_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[^"])*+)({_LONG_NUMBER})'
)

# Possible first characters of a number, array or object stringified by Spark, which quotes infinity.
_JSON_VALUE_START_CHARS = '-0123456789[{"'


def parse_ticket_messages(messages: DataFrame) -> DataFrame:
    """Parse the new-ticket messages, adding typed ticket columns and a ``problem`` error code.

    The code is ``bad_payload`` for anything but one well-formed JSON object, ``bad_id`` for an id
    that is not a 64-bit integer, ``bad_time`` for a timestamp that is not ISO 8601 with an offset,
    and null otherwise. All ticket columns are null for invalid messages. A missing ``created_at``
    defaults to ``received_at``.
    """
    raw = col("raw")
    typed_cols = {name: raw[key] for name, key in _JSON_KEYS.items()}
    typed_cols |= {
        name: _parse_timestamp(typed_cols[name]) for name in _TIMESTAMP_COLUMNS
    }
    typed_cols["id"] = when(
        schema_of_variant(raw["id"]) == "BIGINT", raw["id"].try_cast("long")
    )

    # Reparse only the few payloads with a null id, to distinguish invalid ids from missing ones.
    bad_id = (
        col("id").isNull()
        & from_json("payload", make_schema(id=TEXT))["id"].isNotNull()
    )
    bad_times = [
        raw[_JSON_KEYS[name]].isNotNull() & col(name).isNull()
        for name in _TIMESTAMP_COLUMNS
    ]
    error_code = (
        when(raw.isNull(), "bad_payload")
        .when(bad_id, "bad_id")
        .when(greatest(*bad_times), "bad_time")
    )
    ticket_cols = {name: col(name) for name in TICKET_SCHEMA.names}
    ticket_cols["created_at"] = coalesce("created_at", "received_at")
    return (
        _with_raw_ticket(messages.filter(col("kind") == NEW_TICKET))
        .withColumns(typed_cols)
        .withColumn("problem", error_code)
        .withColumns(
            {
                name: when(isnull("problem"), value)
                for name, value in ticket_cols.items()
            }
        )
        .drop("raw")
    )


def _with_raw_ticket(messages: DataFrame) -> DataFrame:
    """Parse the payload into a ``raw`` struct, or null unless it is exactly one JSON object.

    Spark converts numbers in string fields via a double. The few payloads that could lose
    precision are reparsed with their long numbers wrapped in sentinel-tagged strings.
    """
    raw = col("raw")
    exact = col("exact")
    sentinel = _payload_sentinel()
    maybe_non_string = greatest(
        *(left(raw[key], lit(1)).isin(*_JSON_VALUE_START_CHARS) for key in _TEXT_KEYS)
    )
    replacement = concat(lit('$1"<'), sentinel, lit(':$2>"'))
    wrapped = regexp_replace("payload", lit(_UP_TO_LONG_NUMBER), replacement)
    may_lose_precision = maybe_non_string & col("payload").rlike(_LONG_NUMBER)
    parsed_df = _with_json_object(messages, col("payload"), "raw")
    parsed_df = _with_json_object(parsed_df, when(may_lose_precision, wrapped), "exact")

    unwrap_pattern = concat(lit('"?<'), sentinel, lit(':([^>]+)>"?'))
    fields = {key: raw[key] for key in _RAW_TICKET_SCHEMA.names}
    fields |= {
        key: regexp_replace(exact[key], unwrap_pattern, lit("$1")) for key in _TEXT_KEYS
    }
    unwrapped = struct(*(value.alias(key) for key, value in fields.items()))
    return parsed_df.withColumn(
        "raw", when(exact.isNull(), raw).otherwise(unwrapped)
    ).drop("exact")


def _with_json_object(
    messages: DataFrame, payload: Column, output_col: str
) -> DataFrame:
    """Parse a JSON object payload into ``output_col``, or null if it is invalid.

    Spark's parser ignores content after the first value. To detect it, the payload is wrapped in
    an array with a trailing sentinel and accepted only if the sentinel is the second element.
    """
    json_array = concat(
        lit("["), payload, lit(',{"title":"'), _payload_sentinel(), lit('"}]')
    )
    elements = col(output_col)
    return messages.withColumn(
        output_col,
        from_json(json_array, ArrayType(_RAW_TICKET_SCHEMA), _STRICT_JSON_OPTIONS),
    ).withColumn(
        output_col,
        when(get(elements, 1)["title"] == _payload_sentinel(), get(elements, 0)),
    )


def _payload_sentinel() -> Column:
    """Return a sentinel string that a payload could only forge by containing its own hash."""
    return xxhash64("payload").cast("string")


def _parse_timestamp(text: Column) -> Column:
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    normalized = replace(with_seconds, lit(","), lit("."))
    return when(text.rlike(_ISO_INSTANT), normalized.try_cast(INSTANT))


def serialize_reply_payload() -> Column:
    """Serialize a routed ticket as a JSON object with ``ticket`` and ``probability`` fields."""
    ticket = struct(*(col(name).alias(key) for name, key in _JSON_KEYS.items()))
    return to_json(struct(ticket.alias("ticket"), "probability"), TIMESTAMP_OPTIONS)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply payload into ``ticket`` and ``probability`` columns."""
    schema = make_schema(ticket=_WIRE_TICKET_SCHEMA, probability=DOUBLE)
    reply = col("reply")
    return (
        replies.withColumn("reply", from_json("payload", schema, TIMESTAMP_OPTIONS))
        .withColumns(
            {
                "ticket": reply.ticket.cast(TICKET_SCHEMA),
                "probability": reply.probability,
            }
        )
        .drop("reply")
    )
