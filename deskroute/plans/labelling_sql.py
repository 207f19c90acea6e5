"""DuckDB SQL reference queries for :mod:`deskroute.plans.labelling`."""

from deskroute.plans.shared_sql import TRAINING, cleaned, measures, scored, words

_STEPS = "unnest([1, 2, 4, 8, 16, 32]) steps(model)"
_HELD_OUT = f"""(SELECT model, model AS part, assignee, description AS text
    FROM {TRAINING}, {_STEPS} WHERE id % 3 = 0)"""
_TRAINING_SUBSETS = f"""(SELECT model, id, assignee, description AS text FROM {TRAINING}, {_STEPS}
    WHERE id % 3 <> 0 AND ('0x' || left(md5(id::VARCHAR), 8))::BIGINT % 32 < model)"""

LEARNING_CURVE = f"""
SELECT m.part / 32 AS share,
    (SELECT count(*) FROM {_TRAINING_SUBSETS} WHERE model = m.part) AS training_rows,
    tickets AS test_rows, accuracy, weighted_f_measure
FROM {measures(scored(_HELD_OUT, _TRAINING_SUBSETS, tie_order="label"))} m"""

CONFLICTING_LABELS = f"""
SELECT min(id) AS first_id, len({words("clean")})::INT AS words, sum(votes)::BIGINT AS tickets,
    count(*) AS assignees, first(assignee ORDER BY votes DESC, assignee) AS majority_assignee,
    max(votes) AS majority_tickets
FROM (SELECT clean, assignee, count(*) AS votes, min(id) AS id
    FROM {cleaned(TRAINING)} GROUP BY ALL)
GROUP BY clean HAVING count(*) > 1"""
