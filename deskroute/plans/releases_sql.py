"""DuckDB reference queries for :mod:`deskroute.plans.releases`."""

from deskroute.plans.shared_sql import (
    CLOSURES,
    DISTINCT_MESSAGES,
    TRAINING,
    TRAINING_TOKENS,
    cleaned,
    scored,
    utc_date_trunc,
    words,
)

USABLE_RELEASES = f"""(
SELECT *, row_number() OVER (ORDER BY released_at DESC, model_version DESC) AS age,
    lead(released_at) OVER (ORDER BY released_at, model_version) AS replaced_at
FROM model_releases WHERE corpus_until > (SELECT min(created_at) FROM {TRAINING}))"""

RELEASE_TRAINING = f"""(SELECT model_version AS model, id, assignee, description AS text
    FROM {TRAINING} JOIN model_releases ON created_at < corpus_until)"""

SERVED_TICKETS = scored(
    f"""(SELECT message_id, id, model_version AS model, clean AS text
    FROM {cleaned("incoming_tickets")} JOIN {USABLE_RELEASES}
        ON received_at >= released_at AND (received_at < replaced_at OR replaced_at IS NULL))""",
    RELEASE_TRAINING,
)

_EARLY_TICKETS = f"""(SELECT message_id, id, model_version AS model, clean AS text
    FROM {cleaned("incoming_tickets")}
    JOIN (SELECT * FROM {USABLE_RELEASES} ORDER BY released_at, model_version DESC LIMIT 1)
        ON received_at < released_at)"""

ROUTE_EARLY_TICKETS = f"""
SELECT message_id, id, model AS model_version, choice AS assignee, probability
FROM {scored(_EARLY_TICKETS, RELEASE_TRAINING)}"""

_MESSAGES_BY_LAST_TWO_RELEASES = f"""(SELECT message_id, age, model_version AS model, clean AS text
    FROM {cleaned(DISTINCT_MESSAGES)} JOIN {USABLE_RELEASES} ON age <= 2)"""

MODEL_RELEASE_DIFF = f"""
WITH sides AS {scored(_MESSAGES_BY_LAST_TWO_RELEASES, RELEASE_TRAINING)}
SELECT o.choice AS old_assignee, n.choice AS new_assignee, o.model AS old_version,
    n.model AS new_version, count(*) AS messages, avg(o.probability) AS mean_old_probability,
    avg(n.probability) AS mean_new_probability
FROM sides o JOIN sides n USING (message_id) WHERE o.age = 2 AND n.age = 1 GROUP BY ALL"""

RELEASE_SCORECARD = f"""
SELECT model_version, count(message_id) AS messages, avg(probability) AS mean_probability,
    count(assignee) AS judged, count(*) FILTER (assignee = choice) AS correct,
    correct / nullif(judged, 0) AS accuracy
FROM model_releases LEFT JOIN (SELECT DISTINCT * FROM {SERVED_TICKETS}) ON model = model_version
LEFT JOIN {CLOSURES} ON ticket_id = id GROUP BY model_version"""

UNSEEN_WORD_RATE = f"""
WITH texts AS (SELECT {utc_date_trunc("month", "received_at")} AS month_start, clean FROM {cleaned(DISTINCT_MESSAGES)}),
    uses AS (SELECT month_start, unnest({words("clean")}) AS word FROM texts),
    vocabulary AS (SELECT DISTINCT model_version, token AS word, true AS known
        FROM {TRAINING_TOKENS} JOIN model_releases ON created_at < corpus_until)
SELECT model_version, month_start, count(word) AS words,
    count(word) FILTER (known IS NULL) AS unseen_words,
    count(DISTINCT word) FILTER (known IS NULL) AS distinct_unseen,
    unseen_words / nullif(words, 0) AS unseen_rate
FROM model_releases JOIN (SELECT DISTINCT month_start FROM texts) ON true
LEFT JOIN uses USING (month_start) LEFT JOIN vocabulary USING (model_version, word)
GROUP BY model_version, month_start"""
