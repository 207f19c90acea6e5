"""Model inference for ticket routing, shared by batch and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from deskroute.errors import MemoryLimitExceeded
from deskroute.models.base import Model
from deskroute.operators.cleaning import StopList, with_clean_tokens
from deskroute.runtime.workspace import materialize
from deskroute.schemas import DOUBLE, TEXT, TICKET_SCHEMA, make_schema

# Routings below this confidence should be reviewed manually.
LOW_CONFIDENCE_THRESHOLD = 0.9

# Intermediate routing columns. Input columns with these names are temporarily renamed to avoid collisions.
_TEMP_COLUMN_NAMES = {
    name: f"given_{name}" for name in ("tokens", "text_key", "choice")
}

_PREDICTION_SCHEMA = make_schema(assignee=TEXT, probability=DOUBLE)


def predict(
    df: DataFrame, model: Model | None, output_col: str = "choice"
) -> DataFrame:
    """Add the model's prediction to tokenized or hashed rows, or null if there is no model."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast(_PREDICTION_SCHEMA))
    return model.predict(df, output_col)


def predict_by_selector(
    df: DataFrame,
    selector_col: str,
    models: Mapping[int, Model],
    output_col: str = "choice",
) -> DataFrame:
    """Add the prediction of the model keyed by each row's ``selector_col``, or null if none matches.

    The input is read once. Spark inlines each model into its own conditional branch, so a model
    scores only the rows that select it.
    """
    keys_by_model: dict[Model, list[int]] = {}
    for key, model in models.items():
        keys_by_model.setdefault(model, []).append(key)
    if not keys_by_model:
        return predict(df, None, output_col)
    for model in keys_by_model:
        df = model.hashing.apply(df)
    columns, branches = df.columns, []
    for index, (model, keys) in enumerate(keys_by_model.items()):
        df = model.predict(df, f"{output_col}_{index}")
        branches.append(
            when(col(selector_col).isin(keys), col(f"{output_col}_{index}"))
        )
    return df.select(*columns, coalesce(*branches).alias(output_col))


def prediction_columns(prediction_col: str = "choice") -> list[Column]:
    """Flatten a prediction struct into ``predicted_assignee`` and ``probability`` columns."""
    return [
        col(prediction_col).assignee.alias("predicted_assignee"),
        col(f"{prediction_col}.probability"),
    ]


def is_row_wise(model: Model | None, stop_list: StopList) -> bool:
    """Return whether routing needs no join and can therefore run in a streaming query."""
    return stop_list.row_wise and (model is None or model.row_wise)


def route(tickets: DataFrame, model: Model | None, stop_list: StopList) -> DataFrame:
    """Predict each ticket's ``assignee`` from its cleaned description and add ``probability``.

    An existing assignee is overwritten regardless of confidence. All other columns, including the
    raw description, are unchanged. Returns no rows if there is no model.
    """
    if tickets.isStreaming and not is_row_wise(model, stop_list):
        raise MemoryLimitExceeded(
            "this model or stop list needs a join; publish through an Outbox instead"
        )
    routed_df = _apply_predictions(
        tickets, predict(_clean_tickets(tickets, stop_list), model)
    )
    return routed_df.filter(lit(model is not None))


def route_by_selector(
    tickets: DataFrame,
    selector_col: str,
    models: Mapping[int, Model],
    stop_list: StopList,
) -> DataFrame:
    """Route each ticket as in :func:`route`, using the model keyed by its ``selector_col``.

    Tickets with no matching model are returned unchanged, with probability 0.
    """
    return _apply_predictions(
        tickets,
        predict_by_selector(_clean_tickets(tickets, stop_list), selector_col, models),
    )


class Backlog:
    """A batch of tickets preprocessed once for routing by multiple models.

    The hashed features are reused by all models with the same hashing configuration as the first.
    """

    def __init__(self, tickets: DataFrame, stop_list: StopList):
        self._tickets = tickets
        self._stop_list = stop_list
        self._prepared: DataFrame | None = None

    def route(self, model: Model) -> DataFrame:
        """Route the batch with ``model``, returning the same rows as :func:`route`."""
        if self._prepared is None:
            hashed_df = model.hashing.apply(
                _clean_tickets(self._tickets, self._stop_list)
            )
            self._prepared = materialize(hashed_df, "backlog")
        return _apply_predictions(self._tickets, predict(self._prepared, model))


def _clean_tickets(tickets: DataFrame, stop_list: StopList) -> DataFrame:
    return with_clean_tokens(tickets.withColumnsRenamed(_TEMP_COLUMN_NAMES), stop_list)


def _apply_predictions(tickets: DataFrame, scored_df: DataFrame) -> DataFrame:
    existing_assignee = col("assignee") if "assignee" in tickets.columns else lit(None)
    updated_cols = {
        "assignee": coalesce("choice.assignee", existing_assignee),
        "probability": coalesce("choice.probability", lit(0.0)),
    }
    columns = list(dict.fromkeys([*tickets.columns, *updated_cols]))
    return (
        scored_df.withColumns(updated_cols)
        .select(*(_TEMP_COLUMN_NAMES.get(c, c) for c in columns))
        .toDF(*columns)
    )


def nest_ticket_columns(routed_df: DataFrame) -> DataFrame:
    """Nest the ticket columns in a ``ticket`` struct to match the published schema."""
    envelope_cols = [
        name
        for name in routed_df.columns
        if name not in (*TICKET_SCHEMA.names, "probability")
    ]
    return routed_df.select(
        *envelope_cols, struct(*TICKET_SCHEMA.names).alias("ticket"), "probability"
    )


def flatten(published_df: DataFrame, *envelope_cols: str) -> DataFrame:
    """Select ``message_id``, ``envelope_cols``, the flattened ticket fields and ``probability``."""
    return published_df.select("message_id", *envelope_cols, "ticket.*", "probability")
