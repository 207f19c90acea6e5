"""Small test corpora. All words, insults and addresses in them are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskroute.runtime.sizing import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za én öl".split()

# Null, empty, blank, very short and non-ASCII texts, plus unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünïcode İİ ßß 日本語のテキスト 😀😀 \u00a0no\u2003break",
    "  two  spaces,\ttab\x0bvertical\x0cfeed\x00nul \x1f ▁mark ",
    "?!... --- ***",
]

# Internal operator column names that may collide with input columns.
CLASHING_COLUMNS = (
    "id group key other label score kept component_id weight payload digest tile role cell shard "
    "slot size length start offset ids class lane number rule host path verdict possible winner "
    "listed log_weight sampling_key matches n_words vector scope copies salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        words.append(word + "." if rng.random() < 0.1 else word)
    return " ".join(words)


def replace_random_words(text: str, count: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
