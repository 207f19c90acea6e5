"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected result and are not optimized for speed or scale. They read
the input tables as views of the same name, and the tests compare the Spark output against them.
"""

from functools import reduce

_SEPARATOR = r"[ \t\n\x0B\f\r]"

# Cleaning rules applied in order before stop-word removal. DuckDB lowercases the dotted capital I
# to a single letter, whereas full Unicode case mapping gives a letter and a combining dot.
CLEANING_RULES = {
    "lowercase": "lower(replace({}, chr(304), 'i' || chr(775)))",
    "strip_quotes": "replace({}, chr(34), ' ')",
    "strip_line_break_tags": "replace({}, '<br />', ' ')",
    "strip_symbols": "regexp_replace({}, '[^A-Za-z0-9 ]', ' ', 'g')",
    "strip_digits": "regexp_replace({}, '[0-9]', ' ', 'g')",
    "drop_single_letters": "regexp_replace({}, ' [a-z] ', ' ', 'g')",
    "collapse_spaces": "regexp_replace({}, ' +', ' ', 'g')",
    "trim_text": "trim({}, ' ')",
}

TICKET_COLUMNS = """id, reporter, assignee, assignee_name, created_at, closed_at, status, priority,
    title, description, resolution"""

STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"


def tokens(text: str) -> str:
    """Return SQL that lowercases raw text and splits it on whitespace."""
    lowered = CLEANING_RULES["lowercase"].format(
        f"regexp_replace({text}, '{_SEPARATOR}+$', '')"
    )
    return f"""CASE WHEN coalesce({text}, '') = '' THEN ['']
        WHEN regexp_full_match({text}, '{_SEPARATOR}+') THEN []
        ELSE regexp_split_to_array({lowered}, '{_SEPARATOR}') END"""


def words(text: str, stop_list: str = "[]::VARCHAR[]") -> str:
    """Return SQL that splits text on spaces and drops empty strings and stop words."""
    predicate = f"lambda w: w <> '' AND NOT list_contains({stop_list}, w)"
    return f"list_filter(string_split({text}, ' '), {predicate})"


def utc_date_trunc(unit: str, timestamp: str) -> str:
    """Return SQL for the start date of a timestamp's UTC day, week, month or quarter."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


PLAIN_TEXT = reduce(
    lambda sql, rule: rule.format(sql),
    CLEANING_RULES.values(),
    "coalesce(description, '')",
)


def cleaned(relation: str) -> str:
    """Return a subquery that adds the cleaned description as a ``clean`` column."""
    clean_expr = f"array_to_string({words(PLAIN_TEXT, 'stop_list')}, ' ')"
    return f"(SELECT r.*, coalesce({clean_expr}, '') AS clean FROM {relation} r, {STOP_LIST})"


TRAINING = """(SELECT * REPLACE (coalesce(description, '') AS description)
    FROM labeled_tickets WHERE assignee IS NOT NULL)"""
TRAINING_TOKENS = (
    f"(SELECT *, unnest({tokens('description')}) AS token FROM {TRAINING})"
)
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM incoming_tickets)"
LATEST_MESSAGES = """(SELECT *, min(received_at) OVER (PARTITION BY id) AS first_received_at
    FROM incoming_tickets WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1)"""
CLOSURES = """(SELECT * FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC, update_id DESC) = 1
        AND closed_at IS NOT NULL AND assignee IS NOT NULL)"""
LABELS = f"""(SELECT assignee,
    (row_number() OVER (ORDER BY count(*) DESC, assignee) - 1)::INT AS label, count(*) AS tickets
    FROM {TRAINING} GROUP BY assignee)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"


def hashes(token_rows: str) -> str:
    """Return a subquery of each distinct ``token`` and its signed 32-bit x86 MurmurHash3 (seed 42)."""
    byte = "('0x' || substr(hex(encode(token)) || '00000000', 8 * b + {}, 2))::UBIGINT"
    block = " + ".join(f"{byte.format(2 * i + 1)} * {256**i}" for i in range(4))
    mixed_block = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    mixed_hash = _multiply_uint32(
        f"{_rotate_left_uint32('xor(h, k)', 13)} * 5 + {0xE6546B64}::UBIGINT", 1
    )
    return f"""(
    WITH blocks AS (
        SELECT token, list_transform(list_transform(range(strlen(token) // 4 + 1),
            lambda b: {block}), lambda k: {mixed_block}) AS ks
        FROM (SELECT DISTINCT token FROM {token_rows})),
    body AS (
        SELECT token, xor(xor(list_reduce([42::UBIGINT] || list_slice(ks, 1, len(ks) - 1),
            lambda h, k: {mixed_hash}), ks[-1]), strlen(token)::UBIGINT) AS h
        FROM blocks),
    once AS (SELECT token, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM body),
    twice AS (SELECT token, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM once)
    SELECT token, (xor(h, h >> 16)::BIGINT + 2147483648) % 4294967296 - 2147483648 AS hash
    FROM twice)"""


def bucket(width: str = "10000") -> str:
    return f"((hash % {width} + {width}) % {width})::INT"


BUCKETED_TOKENS = f"""(SELECT *, {bucket()} AS bucket
    FROM {TRAINING_TOKENS} JOIN {hashes(TRAINING_TOKENS)} USING (token))"""

SINGLE_MODEL_TRAINING = (
    f"(SELECT 0 AS model, id, assignee, description AS text FROM {TRAINING})"
)
_EMPTY_TEXTS = "(SELECT 0 AS model, '' AS text WHERE false)"


def naive_bayes(
    texts: str = _EMPTY_TEXTS,
    training: str = SINGLE_MODEL_TRAINING,
    width: str = "10000",
    smoothing: str = "1.0",
    tie_order: str = "-n",
) -> str:
    """Return common table expressions that fit Naive Bayes models and score texts with them.

    ``training`` has ``model``, ``id``, ``assignee`` and ``text``; ``texts`` has ``model`` and
    ``text``. ``ranking`` ranks all assignees for each text, and ``choices`` holds the top prediction.
    """
    alpha = f"({smoothing})::DOUBLE"
    return f"""
    learned AS (SELECT * FROM {training}),
    asked AS (SELECT *, row_number() OVER (ORDER BY model, text) AS text_id
        FROM (SELECT DISTINCT model, text FROM {texts})),
    learned_tokens AS (SELECT model, id, assignee, unnest({tokens("text")}) AS token FROM learned),
    asked_tokens AS (SELECT model, text_id, unnest({tokens("text")}) AS token FROM asked),
    hashed AS {hashes("(SELECT token FROM learned_tokens UNION SELECT token FROM asked_tokens)")},
    terms AS (SELECT model, id, assignee, {bucket(width)} AS bucket, count(*) AS term_count
        FROM learned_tokens JOIN hashed USING (token) GROUP BY ALL),
    corpus AS (SELECT model, count(*) AS total, count(DISTINCT assignee) AS classes
        FROM learned GROUP BY model),
    idf AS (SELECT model, bucket, count(id) AS doc_freq, ln((total + 1) / (count(id) + 1)) AS idf
        FROM (SELECT model, total, unnest(range({width}))::INT AS bucket FROM corpus)
        LEFT JOIN terms USING (model, bucket) GROUP BY model, bucket, total),
    sums AS (SELECT model, assignee, bucket, sum(term_count)::BIGINT AS term_count,
            sum(term_count) * idf AS weight
        FROM terms JOIN idf USING (model, bucket) GROUP BY model, assignee, bucket, idf),
    classes AS (SELECT model, assignee, {tie_order} AS tie_order,
            ln((n + {alpha}) / (total + {alpha} * classes)) AS log_prior,
            coalesce(weight, 0) + {alpha} * {width} AS divisor
        FROM (SELECT model, assignee, count(*) AS n FROM learned GROUP BY ALL)
        JOIN corpus USING (model) LEFT JOIN {LABELS} USING (assignee)
        LEFT JOIN (SELECT model, assignee, fsum(weight) AS weight FROM sums GROUP BY ALL)
            USING (model, assignee)),
    effects AS (SELECT model, text_id, token, assignee,
            uses * idf * ln((coalesce(weight, 0) + {alpha}) / divisor) AS effect
        FROM (SELECT model, text_id, token, {bucket(width)} AS bucket, count(*) AS uses
            FROM asked_tokens JOIN hashed USING (token) GROUP BY ALL)
        JOIN idf USING (model, bucket) JOIN classes USING (model)
        LEFT JOIN sums USING (model, assignee, bucket)),
    scores AS (SELECT model, text_id, assignee, tie_order, log_prior + coalesce(effect, 0) AS score
        FROM asked JOIN classes USING (model)
        LEFT JOIN (SELECT text_id, assignee, fsum(effect) AS effect FROM effects GROUP BY ALL)
            USING (text_id, assignee)),
    ranking AS (SELECT model, text_id, assignee, behind,
            row_number() OVER (PARTITION BY text_id
                ORDER BY round(behind, 10), tie_order, assignee)::INT AS place,
            exp(-behind) / sum(exp(-behind)) OVER (PARTITION BY text_id) AS probability
        FROM (SELECT *, max(score) OVER (PARTITION BY text_id) - score AS behind FROM scores)),
    choices AS (SELECT model, text, assignee AS choice, probability
        FROM ranking JOIN asked USING (model, text_id) WHERE place = 1)"""


def scored(texts: str, training: str = SINGLE_MODEL_TRAINING, **settings: str) -> str:
    """Return a subquery adding ``choice`` and ``probability`` to the ``texts`` rows that have a model."""
    return f"""(WITH given AS (SELECT * FROM {texts}), {naive_bayes("given", training, **settings)}
    SELECT * FROM given JOIN choices USING (model, text))"""


def routed(tickets: str) -> str:
    """Return a subquery adding the default model's ``choice`` for each cleaned ticket description."""
    return scored(f"(SELECT *, 0 AS model, clean AS text FROM {cleaned(tickets)})")


def class_counts(predictions: str) -> str:
    """Return SQL counting actual (``assignee``), predicted (``choice``) and correct labels per ``part``."""
    return f"""(WITH pairs AS (SELECT * FROM {predictions})
    SELECT part, name, sum(n)::BIGINT AS n, sum(p)::BIGINT AS p, sum(c)::BIGINT AS c,
        sum(sum(n)) OVER (PARTITION BY part)::BIGINT AS total
    FROM (SELECT part, assignee AS name, 1 AS n, 0 AS p, (assignee = choice)::INT AS c FROM pairs
        UNION ALL SELECT part, choice, 0, 1, 0 FROM pairs)
    GROUP BY part, name)"""


def measures(predictions: str) -> str:
    """Return SQL for weighted classification metrics per ``part``, comparing ``choice`` to ``assignee``."""
    return f"""(SELECT part, max(total) AS tickets,
        sum(n / total * (p - c) / nullif(total - n, 0)) AS weighted_false_positive_rate,
        sum(n / total * c / n) AS weighted_true_positive_rate,
        sum(n / total * 2 * c / (n + p)) AS weighted_f_measure,
        sum(n / total * coalesce(c / nullif(p, 0), 0)) AS weighted_precision,
        sum(n / total * c / n) AS weighted_recall,
        sum(c) / max(total) AS accuracy, 100 * sum(c) / max(total) AS accuracy_percent,
        sum(c)::BIGINT AS correct, max(n) / max(total) AS baseline_accuracy, count(*) AS classes
    FROM {class_counts(predictions)} WHERE n > 0 GROUP BY part)"""


METRIC_COLUMNS = """weighted_false_positive_rate, weighted_true_positive_rate, weighted_f_measure,
    weighted_precision, weighted_recall, accuracy, accuracy_percent"""
