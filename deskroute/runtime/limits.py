"""Size limits for data held in a single process or broadcast to every task.

Each limit is a session setting, so a cluster with more memory can raise it, for example with
``--conf spark.deskroute.maxModelWeights=67108864``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Above this limit, stop words are removed with a join instead of a set lookup.
MAX_INLINE_STOP_WORDS = Limit("spark.deskroute.maxInlineStopWords", 20_000)

# Above this limit, a lookup table is shuffled instead of broadcast.
MAX_BROADCAST_ROWS = Limit("spark.deskroute.maxBroadcastRows", 100_000)

# Above any of these limits, a linear model stays distributed and scoring uses a join. The second
# caps the total weights across all models in one fit; the third caps those copied to each task.
MAX_COUNT_CELLS = Limit("spark.deskroute.maxCountCells", 6_000_000)
MAX_MODEL_WEIGHTS = Limit("spark.deskroute.maxModelWeights", 16_777_216)
MAX_TASK_WEIGHTS = Limit("spark.deskroute.maxTaskWeights", 4_000_000)

# Target partition size in bytes for text that is about to be exploded into one row per word.
MAX_TASK_TEXT_BYTES = Limit("spark.deskroute.maxTaskTextBytes", 8 * 2**20)

# Control data collected to the driver: assignee names, releases, commands and partition lists.
MAX_CONTROL_ROWS = Limit("spark.deskroute.maxControlRows", 1_000_000)
