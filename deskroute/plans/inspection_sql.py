"""DuckDB SQL reference queries for the closed-form results of :mod:`deskroute.plans.inspection`."""

from deskroute.plans.shared_sql import BUCKETED_TOKENS, naive_bayes

NAIVE_BAYES_PARAMETERS = f"""(WITH {naive_bayes()}
SELECT assignee, bucket, term_count, idf, log_prior,
    ln((coalesce(weight, 0) + 1) / divisor) AS log_likelihood
FROM classes JOIN idf USING (model) LEFT JOIN sums USING (model, assignee, bucket))"""

NAIVE_BAYES_MODEL = f"""
SELECT assignee, bucket, log_prior, log_likelihood FROM {NAIVE_BAYES_PARAMETERS}"""

TOP_TERMS_PER_ASSIGNEE = f"""
WITH parameters AS {NAIVE_BAYES_PARAMETERS},
    advantages AS (
        SELECT own.assignee, bucket, own.log_likelihood - max(rival.log_likelihood) AS advantage
        FROM parameters own JOIN parameters rival USING (bucket)
        WHERE own.term_count > 0 AND own.assignee <> rival.assignee
        GROUP BY own.assignee, bucket, own.log_likelihood),
    commonest AS (SELECT assignee, bucket, token, count(*) AS occurrences
        FROM {BUCKETED_TOKENS} GROUP BY assignee, bucket, token
        QUALIFY row_number() OVER (PARTITION BY assignee, bucket ORDER BY count(*) DESC, token) = 1)
SELECT assignee,
    row_number() OVER (PARTITION BY assignee ORDER BY round(advantage, 6) DESC, bucket)::INT
        AS term_rank,
    bucket, token, occurrences, advantage
FROM advantages JOIN commonest USING (assignee, bucket) QUALIFY term_rank <= 20"""
