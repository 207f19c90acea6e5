"""DuckDB SQL equivalents of the queries in :mod:`deskroute.plans.features`."""

from deskroute.plans.shared_sql import BUCKETED_TOKENS, LABELS, TRAINING, bucket, tokens

TOKENIZE = f"SELECT id, {tokens('description')} AS words FROM {TRAINING}"

HASHING_TF = (
    f"SELECT id, bucket, count(*) AS term_count FROM {BUCKETED_TOKENS} GROUP BY ALL"
)

IDF_WEIGHTS = f"""
SELECT bucket::INT AS bucket, count(id) AS doc_freq,
    ln(((SELECT count(*) FROM {TRAINING}) + 1) / (count(id) + 1)) AS idf
FROM range(10000) buckets(bucket) LEFT JOIN ({HASHING_TF}) USING (bucket) GROUP BY bucket"""

LABEL_INDEX = f"SELECT * FROM {LABELS}"

TFIDF_FEATURES = f"""
SELECT id, bucket, label, term_count * idf AS weight
FROM ({HASHING_TF}) JOIN ({IDF_WEIGHTS}) USING (bucket)
JOIN {TRAINING} USING (id) JOIN {LABELS} USING (assignee)"""

HASH_COLLISIONS = f"""
WITH widths(width) AS (VALUES (1000), (10000), (100000)),
    buckets AS (SELECT width, {bucket("width")}, count(*) AS held, sum(uses) - max(uses) AS masked
        FROM (SELECT token, hash, count(*) AS uses FROM {BUCKETED_TOKENS} GROUP BY ALL), widths
        GROUP BY ALL)
SELECT width, coalesce(sum(held), 0)::BIGINT AS distinct_tokens, count(held) AS used_buckets,
    count(*) FILTER (held > 1) AS shared_buckets, coalesce(max(held), 0) AS largest_bucket,
    coalesce(sum(masked), 0)::BIGINT AS masked_occurrences
FROM widths LEFT JOIN buckets USING (width) GROUP BY width"""
