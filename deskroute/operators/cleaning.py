"""Ticket description cleaning with a stop word list supplied as data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sha2,
    size,
    split,
    when,
)

from deskroute.functions.arrays import let
from deskroute.functions.text import (
    CLEANING_RULES,
    or_empty,
    split_plain_words,
    filter_stop_words,
)
from deskroute.runtime import limits
from deskroute.runtime.sizing import collect_if_small
from deskroute.runtime.workspace import materialize

RULE_NAMES = (*(rule.__name__ for rule in CLEANING_RULES), "remove_stopwords")


class StopList:
    """A set of stop words inlined in the query plan."""

    row_wise = True

    def __init__(self, words: Iterable[str] = ()):
        self._words = frozenset(words)

    @staticmethod
    def from_table(stop_words_df: DataFrame) -> "StopList":
        """Build an inline or join-based stop list from the ``word`` column, depending on size."""
        words = stop_words_df.select("word").dropna()
        collected = collect_if_small(words, limits.MAX_INLINE_STOP_WORDS)
        return (
            JoinedStopList(words)
            if collected is None
            else StopList(collected["word"].to_pylist())
        )

    def remove(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stop words and empty strings from an array column, keeping order and duplicates."""
        return df.withColumn(column, filter_stop_words(column, self._words))


class JoinedStopList(StopList):
    """A stop list too large to send to every task, matched to each distinct text with a join."""

    row_wise = False

    def __init__(self, stop_words_df: DataFrame):
        super().__init__()
        self._table = stop_words_df

    def remove(self, df: DataFrame, column: str) -> DataFrame:
        keyed_df = super().remove(df, column)
        keyed_df = keyed_df.withColumn("text_key", sha2(array_join(column, " "), 256))
        matches_df = (
            keyed_df.select("text_key", explode(column).alias("word"))
            .distinct()
            .join(self._table, "word", "left_semi")
            .groupBy("text_key")
            .agg(collect_list("word").alias("found"))
        )
        stop_words = coalesce("found", array())
        # Materialize this side so Spark can split a join skewed by a heavily duplicated text.
        return (
            keyed_df.join(materialize(matches_df, "stop-words"), "text_key", "left")
            .withColumn(
                column, F.filter(column, lambda word: ~array_contains(stop_words, word))
            )
            .select(*df.columns)
        )


def with_clean_words(
    tickets: DataFrame, stop_list: StopList, output_col: str = "words"
) -> DataFrame:
    """Add the words of the cleaned description as an array, which may be empty."""
    words_df = tickets.withColumn(
        output_col, split_plain_words(or_empty("description"))
    )
    return stop_list.remove(words_df, output_col)


def as_tokens(clean_words: Column) -> Column:
    """Return the cleaned words, or one empty token if there are none, matching the tokenizer."""
    return let(clean_words, lambda w: when(size(w) > 0, w).otherwise(array(lit(""))))


def with_clean_tokens(tickets: DataFrame, stop_list: StopList) -> DataFrame:
    """Add the cleaned ``tokens`` column used for scoring."""
    cleaned_df = with_clean_words(tickets, stop_list, "tokens")
    return cleaned_df.withColumn("tokens", as_tokens(col("tokens")))


def summarize(tickets: DataFrame, stop_list: StopList) -> DataFrame:
    """Replace the description with its cleaned text, and a null assignee with an empty string."""
    summary_cols = {
        "description": array_join("words", " "),
        "assignee": or_empty("assignee"),
    }
    return with_clean_words(tickets, stop_list).withColumns(summary_cols).drop("words")


def with_rule_outputs(tickets: DataFrame, stop_list: StopList) -> DataFrame:
    """Add one column per name in :data:`RULE_NAMES`, holding the description after that rule."""
    text = or_empty("description")
    for rule in CLEANING_RULES:
        tickets = tickets.withColumn(rule.__name__, rule(text))
        text = col(rule.__name__)
    final_col = RULE_NAMES[-1]
    cleaned_df = stop_list.remove(
        tickets.withColumn(final_col, split(text, " ")), final_col
    )
    return cleaned_df.withColumn(final_col, array_join(final_col, " "))
