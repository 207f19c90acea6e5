"""Release gate that promotes a model only if it is at least as accurate as the incumbent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, timestamp_micros
from pyspark.sql.types import BooleanType

from deskroute.models.base import Model
from deskroute.operators.cleaning import StopList, with_clean_tokens
from deskroute.operators.history import get_closed_tickets, get_latest_messages
from deskroute.operators.ordering import exclude_keys
from deskroute.operators.routing import predict
from deskroute.plans.releases import fit_releases
from deskroute.runtime.files import CommitLog
from deskroute.runtime.sizing import create_local_df
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import LONG, make_schema
from deskroute.sources.model_store import ModelStore, Release, SavedModelRef
from deskroute.sources.tables import Tables

DECISION_SCHEMA = make_schema(
    model_version=LONG,
    incumbent_version=LONG,
    test_tickets=LONG,
    candidate_correct=LONG,
    incumbent_correct=LONG,
    promoted=BooleanType(),
)


def closed_since_training(
    incoming_df: DataFrame, updates_df: DataFrame, labeled_df: DataFrame, as_of: int
) -> DataFrame:
    """Return the ``description`` and final ``assignee`` of closed tickets not used in training.

    Only messages and updates up to ``as_of`` (Unix epoch microseconds) are considered.
    """
    cutoff = timestamp_micros(lit(as_of))
    closed_df = exclude_keys(
        get_closed_tickets(updates_df.filter(col("updated_at") <= cutoff)),
        labeled_df,
        "id",
    )
    latest_df = get_latest_messages(
        incoming_df.filter(col("received_at") <= cutoff), "description"
    )
    return latest_df.join(closed_df, "id").select("description", "assignee")


class ReleaseGate:
    """Evaluates candidate models in release order and logs each decision in the model store."""

    def __init__(self, store: ModelStore, stop_list: StopList):
        self._store, self._stop_list = store, stop_list
        self._log = CommitLog(store.spark, f"{store.folder}/_decisions")
        self._decisions = [
            self._log.read(n + 1) for n in range(self._log.latest_number())
        ]

    def offer(
        self, model: Model, version: int, released_at: int, test_df: DataFrame
    ) -> bool:
        """Save a candidate and promote it unless the incumbent is more accurate on ``test_df``.

        Each version is evaluated once. Resubmitting it only completes an interrupted release.
        """
        decision = next(
            (entry for entry in self._decisions if entry["model_version"] == version),
            None,
        )
        if decision is None:
            model_ref = self._store.save(f"candidate-{model.algorithm}", model)
            decision = self._judge(model, test_df) | {
                "model_version": version,
                "saved": vars(model_ref),
            }
            self._log.commit(len(self._decisions) + 1, decision)
            self._decisions.append(decision)
        if decision["promoted"]:
            release = Release(
                released_at, version, version, SavedModelRef(**decision["saved"])
            )
            self._store.reschedule([release])
        return decision["promoted"]

    def decisions(self) -> DataFrame:
        rows = (
            [entry[name] for name in DECISION_SCHEMA.names] for entry in self._decisions
        )
        return create_local_df(self._store.spark, rows, DECISION_SCHEMA)

    def _judge(self, candidate: Model, test_df: DataFrame) -> dict:
        """Evaluate the candidate and the incumbent on the test set in a single pass."""
        last_promoted = next(
            (entry for entry in reversed(self._decisions) if entry["promoted"]), None
        )
        incumbent = (
            self._store.load(SavedModelRef(**last_promoted["saved"]))
            if last_promoted
            else None
        )
        cleaned_df = with_clean_tokens(test_df, self._stop_list)
        scored_df = predict(predict(cleaned_df, candidate, "new"), incumbent, "old")
        correct_counts = (
            count_if(col(column).assignee == col("assignee"))
            for column in ("new", "old")
        )
        num_tickets, candidate_correct, incumbent_correct = scored_df.agg(
            count("*"), *correct_counts
        ).first()
        return {
            "incumbent_version": (
                last_promoted["model_version"] if last_promoted else None
            ),
            "test_tickets": num_tickets,
            "candidate_correct": candidate_correct,
            "incumbent_correct": incumbent_correct if last_promoted else None,
            "promoted": candidate_correct >= incumbent_correct,
        }


def gated_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each planned release through the gate, using data available as of its release time."""
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, new_scratch_dir(spark, "models"))
    gate = ReleaseGate(store, tables.stop_list())
    source_dfs = [
        *map(tables.read, ("incoming_tickets", "ticket_updates", "labeled_tickets"))
    ]
    for release, model in fit_releases(tables).items():
        test_df = closed_since_training(*source_dfs, as_of=release.released_at)
        gate.offer(model, release.model_version, release.released_at, test_df)
    return gate.decisions()
