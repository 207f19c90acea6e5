"""DuckDB SQL equivalents of the queries in :mod:`deskroute.plans.cleaning`."""

from itertools import pairwise

from deskroute.plans.shared_sql import (
    LABELS,
    DISTINCT_MESSAGES,
    PLAIN_TEXT,
    CLEANING_RULES,
    STOP_LIST,
    TRAINING,
    cleaned,
    words,
)

CLEAN_TEXT = f"""
SELECT message_id, clean AS description, coalesce(assignee, '') AS assignee
FROM {cleaned("incoming_tickets")}"""

_STEPS = list(pairwise(["description", *CLEANING_RULES, "remove_stopwords"]))

CLEANING_TRACE = f"""
SELECT id, description,
    {", ".join(f"{CLEANING_RULES[output_col].format(input_col)} AS {output_col}" for input_col, output_col in _STEPS[:-1])},
    coalesce(array_to_string({words("trim_text", "stop_list")}, ' '), '') AS remove_stopwords
FROM (SELECT id, coalesce(description, '') AS description FROM labeled_tickets), {STOP_LIST}"""

CLEANING_RULE_EFFECTS = f"WITH trace AS ({CLEANING_TRACE})" + "UNION ALL".join(
    f"""
    SELECT {rule_number} AS rule_number, '{output_col}' AS rule_name,
        count(*) FILTER ({output_col} <> {input_col}) AS rows_changed,
        coalesce(sum(length({output_col})), 0)::BIGINT AS chars_left,
        coalesce(sum(len({words(output_col)})), 0)::BIGINT AS words_left,
        count(*) FILTER ({output_col} = '') AS rows_empty
    FROM trace """
    for rule_number, (input_col, output_col) in enumerate(_STEPS, start=1)
)

STOP_WORD_USAGE = f"""
SELECT word, entries, count(message_id) AS removals, count(DISTINCT message_id) AS messages
FROM (SELECT word, count(*) AS entries FROM stop_words GROUP BY word)
LEFT JOIN (SELECT message_id, unnest({words(PLAIN_TEXT)}) AS word FROM {DISTINCT_MESSAGES}) USING (word)
GROUP BY word, entries"""

STOP_WORD_CANDIDATES = f"""
WITH uses AS (SELECT DISTINCT id, assignee, unnest({words("clean")}) AS word
        FROM {cleaned(TRAINING)}),
    frequent AS (SELECT word, count(*) AS holding, total
        FROM uses, (SELECT count(*) AS total FROM {TRAINING})
        GROUP BY word, total HAVING 100 * count(*) >= total)
SELECT word, holding AS tickets, holding / total AS ticket_share,
    sum(abs(coalesce(own, 0) / holding - labels.tickets / total)) / 2 AS distance
FROM frequent JOIN {LABELS} labels ON true
LEFT JOIN (SELECT word, assignee, count(*) AS own FROM uses GROUP BY ALL) USING (word, assignee)
GROUP BY word, holding, total"""
