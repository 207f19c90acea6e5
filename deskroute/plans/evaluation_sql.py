"""DuckDB SQL equivalents of the deterministic queries in :mod:`deskroute.plans.evaluation`."""

from deskroute.plans.shared_sql import (
    LABELS,
    SINGLE_MODEL_TRAINING,
    TRAINING,
    cleaned,
    measures,
    naive_bayes,
    scored,
    utc_date_trunc,
)

SCORE_LABELED_TICKETS = f"""
SELECT id, s.assignee, choice AS predicted_assignee, truth.label, chosen.label AS prediction,
    probability
FROM {scored(SINGLE_MODEL_TRAINING)} s JOIN {LABELS} truth USING (assignee)
JOIN {LABELS} chosen ON chosen.assignee = choice"""

_FOLD = "((id % 3 + 3) % 3)::INT"


def _fold_queries(
    source: str = TRAINING,
    train_col: str = "description",
    test_col: str = "description",
) -> tuple[str, str]:
    """Build subqueries for each fold's test rows (with the fold as ``part``) and training rows."""
    test_query = f"(SELECT {_FOLD} AS model, model AS part, id, assignee, {test_col} AS text FROM {source})"
    train_query = f"""(SELECT model::INT AS model, id, assignee, {train_col} AS text
        FROM {source}, range(3) folds(model) WHERE {_FOLD} <> model)"""
    return test_query, train_query


def _out_of_fold_query(*fold_args: str, **model_params: str) -> str:
    """Build a query that predicts each row with the model trained on the other folds."""
    return scored(*_fold_queries(*fold_args), tie_order="label", **model_params)


OUT_OF_FOLD_PREDICTIONS = f"""
SELECT id, {_FOLD} AS fold, assignee, choice AS predicted_assignee, probability
FROM {TRAINING} LEFT JOIN {_out_of_fold_query()} USING (id, assignee)"""

CROSS_VALIDATE = f"""
SELECT part AS fold, (SELECT count(*) FROM {TRAINING}) - tickets AS training_rows,
    tickets AS test_rows, weighted_f_measure, accuracy,
    avg(weighted_f_measure) OVER () AS mean_f_measure
FROM {measures(_out_of_fold_query())}"""

TUNE_CONFIDENCE_TEMPERATURE = f"""
WITH {naive_bayes(*_fold_queries(), tie_order="label")},
    cooled AS (SELECT id, temperature, sum(exp(-behind / temperature)) AS mass,
            max(behind / temperature) FILTER (r.assignee = t.assignee) AS own_gap,
            bool_or(r.assignee = t.assignee AND place = 1) AS correct
        FROM {_fold_queries()[0]} t JOIN asked USING (model, text) JOIN ranking r USING (text_id),
            unnest([1, 2, 4, 6, 8, 12, 16, 24, 32, 64]::DOUBLE[]) temperatures(temperature)
        GROUP BY id, temperature HAVING own_gap IS NOT NULL)
SELECT temperature, count(*) AS tickets, avg(own_gap + ln(mass)) AS log_loss,
    avg(1 / mass) AS mean_probability, avg(correct::INT) AS accuracy,
    row_number() OVER (ORDER BY round(log_loss, 9), temperature) = 1 AS is_best
FROM cooled GROUP BY temperature"""

_GRID_FOLDS = " UNION ALL ".join(
    f"""SELECT {width} AS width, {smoothing}::DOUBLE AS smoothing, weighted_f_measure AS score
    FROM {measures(_out_of_fold_query(width=width, smoothing=smoothing))}"""
    for width in ("1000", "10000", "100000")
    for smoothing in ("0.1", "1.0")
)

GRID_SEARCH = f"""
SELECT width, smoothing, avg(score) AS mean_f_measure, min(score) AS min_f_measure,
    max(score) AS max_f_measure,
    row_number() OVER (ORDER BY round(avg(score), 9) DESC, width, smoothing) = 1 AS is_best
FROM ({_GRID_FOLDS}) GROUP BY width, smoothing"""

_VARIANT_FOLDS = " UNION ALL ".join(
    f"SELECT '{variant}' AS variant, * FROM {measures(_out_of_fold_query(cleaned(TRAINING), *text_cols))}"
    for variant, text_cols in {
        "neither": ("description", "description"),
        "scoring_only": ("description", "clean"),
        "both": ("clean", "clean"),
    }.items()
)

COMPARE_CLEANING = f"""
SELECT variant, sum(tickets)::BIGINT AS tickets, sum(correct)::BIGINT AS correct,
    sum(correct) / sum(tickets) AS accuracy, avg(weighted_f_measure) AS mean_f_measure
FROM ({_VARIANT_FOLDS}) GROUP BY variant"""

_QUARTER = utc_date_trunc("quarter", "created_at")

QUARTERLY_BACKTEST = f"""
WITH earlier AS (SELECT model, id, assignee, description AS text
        FROM {TRAINING}, (SELECT DISTINCT {_QUARTER} AS model FROM {TRAINING})
        WHERE {_QUARTER} < model),
    own AS (SELECT {_QUARTER} AS model, model AS part, assignee, clean AS text
        FROM {cleaned(TRAINING)})
SELECT m.part AS quarter_start,
    (SELECT count(*) FROM earlier WHERE model = m.part) AS training_rows, tickets,
    (SELECT count(*) FROM own ANTI JOIN earlier USING (model, assignee) WHERE model = m.part)
        AS new_assignee_tickets,
    accuracy, weighted_f_measure
FROM {measures(scored("own", "earlier"))} m"""
