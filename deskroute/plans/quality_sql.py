"""DuckDB SQL reference queries for the exact results of :mod:`deskroute.plans.quality`."""

from deskroute.plans.shared_sql import (
    METRIC_COLUMNS,
    class_counts,
    measures,
    utc_date_trunc,
)

ROUTING_OUTCOMES = """
SELECT ticket_id, sent_at, l.assignee, ticket.assignee AS predicted_assignee, probability,
    l.assignee = ticket.assignee AS correct
FROM (SELECT * FROM past_routings
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC, message_id DESC) = 1)
JOIN labeled_tickets l ON l.id = ticket_id
WHERE l.assignee IS NOT NULL AND ticket.assignee IS NOT NULL AND probability BETWEEN 0 AND 1"""

_OUTCOMES = f"({ROUTING_OUTCOMES})"
_LABEL_PREDICTION_PAIRS = (
    f"(SELECT 0 AS part, assignee, predicted_assignee AS choice FROM {_OUTCOMES})"
)

CONFUSION_COUNTS = f"""
SELECT assignee, predicted_assignee, count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY assignee) AS share_of_assignee
FROM {_OUTCOMES} GROUP BY assignee, predicted_assignee"""

CLASS_METRICS = f"""
SELECT name AS assignee, n AS tickets, p AS predicted, c AS correct,
    coalesce(c / nullif(p, 0), 0) AS class_precision, c / nullif(n, 0) AS class_recall,
    (p - c) / nullif(total - n, 0) AS false_positive_rate, 2 * c / (n + p) AS f_measure
FROM {class_counts(_LABEL_PREDICTION_PAIRS)}"""

WEIGHTED_METRICS = f"""
SELECT coalesce(tickets, 0) AS tickets, {METRIC_COLUMNS}
FROM (SELECT 0 AS part) LEFT JOIN {measures(_LABEL_PREDICTION_PAIRS)} USING (part)"""

MONTHLY_ROUTING_QUALITY = f"""
WITH monthly AS (SELECT *, {utc_date_trunc("month", "sent_at")} AS part, predicted_assignee AS choice
    FROM {_OUTCOMES})
SELECT part AS month_start, tickets, accuracy, weighted_precision, weighted_f_measure,
    baseline_accuracy, mean_probability
FROM {measures("monthly")}
JOIN (SELECT part, avg(probability) AS mean_probability FROM monthly GROUP BY ALL) USING (part)"""

CONFIDENCE_CALIBRATION = f"""
WITH banded AS (SELECT *, least(floor(10 * probability), 9) AS own FROM {_OUTCOMES})
SELECT band::INT AS band, count(*) FILTER (own = band) AS tickets,
    avg(probability) FILTER (own = band) AS mean_probability,
    avg(correct::INT) FILTER (own = band) AS accuracy,
    avg((own >= band)::INT) AS coverage_from_here,
    avg(correct::INT) FILTER (own >= band) AS accuracy_from_here
FROM range(10) bands(band) LEFT JOIN banded ON true GROUP BY band"""

ASSIGNEE_THRESHOLDS = f"""
WITH levels AS (
    SELECT *, count(*) OVER surer AS taken, count(*) FILTER (correct) OVER surer AS hits
    FROM {_OUTCOMES} WINDOW surer AS (PARTITION BY predicted_assignee ORDER BY probability DESC))
SELECT predicted_assignee, count(*) AS tickets,
    min(probability) FILTER (10 * hits >= 9 * taken) AS threshold,
    coalesce(arg_min(taken, probability) FILTER (10 * hits >= 9 * taken), 0) AS accepted,
    coalesce(arg_min(hits, probability) FILTER (10 * hits >= 9 * taken), 0) AS accepted_correct,
    accepted / tickets AS coverage
FROM levels GROUP BY predicted_assignee"""

MISROUTING_DELAY = f"""
WITH closed AS (
    SELECT o.assignee, correct, (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS duration
    FROM {_OUTCOMES} o JOIN labeled_tickets ON id = ticket_id WHERE closed_at >= created_at)
SELECT assignee, correct, count(*) AS tickets, avg(duration) AS mean_hours,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_hours,
    list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_hours
FROM closed GROUP BY assignee, correct"""
