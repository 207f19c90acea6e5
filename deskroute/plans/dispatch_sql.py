"""DuckDB SQL equivalents of the queries in :mod:`deskroute.plans.dispatch`."""

from deskroute.plans.shared_sql import (
    LATEST_MESSAGES,
    DISTINCT_MESSAGES,
    cleaned,
    naive_bayes,
    routed,
    utc_date_trunc,
)

_RANKED = f"""
WITH messages AS (SELECT message_id, 0 AS model, clean AS text FROM {cleaned(DISTINCT_MESSAGES)}),
    {naive_bayes("messages")}"""

TOP_ASSIGNEE_CANDIDATES = f"""{_RANKED}
SELECT message_id, place AS candidate_rank, assignee,
    if(probability < 1e-12, 0, probability) AS probability
FROM messages JOIN asked USING (text) JOIN ranking USING (text_id) WHERE place <= 3"""

EXPLAIN_ROUTING = f"""{_RANKED},
    placed AS (SELECT * FROM effects JOIN ranking USING (model, text_id, assignee)),
    reasons AS (SELECT text_id, best.assignee, rival.assignee AS runner_up, token AS word,
            best.effect - rival.effect AS contribution
        FROM placed best JOIN placed rival USING (text_id, token)
        WHERE best.place = 1 AND rival.place = 2 AND token <> '')
SELECT message_id,
    row_number() OVER (PARTITION BY message_id ORDER BY round(contribution, 6) DESC, word)::INT
        AS word_rank,
    assignee, runner_up, word, contribution
FROM messages JOIN asked USING (text) JOIN reasons USING (text_id)
WHERE contribution > 0.000001 QUALIFY word_rank <= 3"""

REVIEW_QUEUE = f"""
SELECT {utc_date_trunc("week", "received_at")} AS week_start, choice AS assignee,
    row_number() OVER (PARTITION BY week_start, choice
        ORDER BY round(probability, 6), received_at, id)::INT AS queue_rank,
    id, probability, description
FROM {routed(LATEST_MESSAGES)} WHERE probability < 0.9 QUALIFY queue_rank <= 5"""
