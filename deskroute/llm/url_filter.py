"""URL allowlists and blocklists, applied through a Bloom filter cascade.

A rule can only match a URL if its key, ``host + path``, is one of the URL's host suffixes followed
by one of its path prefixes. The keys of all pages therefore form a complete universe, over which
the cascade is exact. Pages are never joined with the rules and never shuffled, so host skew adds no
cost. A list too large for one cascade is split across several, with one pass each, and the best
match so far is materialized between passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from deskroute.llm.bloom_cascade import build_cascades
from deskroute.llm.frames import constant_array
from deskroute.runtime.sizing import collect_rows
from deskroute.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match wins; ties go to the longer host, and
    then to ``block``. If no rule matches, or the URL is null or malformed, ``rule`` is null and the
    verdict is ``default``.

    A null rule path is treated as empty. Rules with no host, an unknown verdict or a non-empty path
    without a leading slash never match. Duplicate pages are preserved; other columns are ignored.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        col("host").rlike(r"\A[^/]+\z")
        & left("path", lit(1)).isin("", "/")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    url_parts = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates = _candidate_rules(rules).alias("possible")
    keys = transform("possible", lambda rule: _rule_key(rule.verdict, rule.rule))
    cascades = build_cascades(
        listed=rules.select(
            _rule_key(col("verdict"), concat("host", "path")).alias("key")
        ),
        universe=url_parts.select(candidates).select(explode(keys).alias("key")),
    )
    best_match = array_max(
        zip_with("listed", "possible", lambda hit, rule: when(hit, rule))
    )
    result = url_parts.withColumn("winner", lit(None))
    for pass_idx, cascade in enumerate(cascades):
        previous = materialize(result, "url-verdicts") if pass_idx else result
        probed = previous.select("*", candidates).withColumn(
            "listed", cascade.contains_each(keys)
        )
        result = probed.select(
            *url_parts.columns, greatest("winner", best_match).alias("winner")
        )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return result.select("page_id", "host", "path", "winner.rule", verdict)


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the rules that could match a page's ``host`` and ``path``, comparable by precedence.

    Only the host depths and path lengths that occur in ``rules`` need to be checked.
    """
    depth = size(split("host", r"\."))
    length = F.length("path")
    shapes = rules.select(
        depth.alias("depth"), length.alias("length"), "verdict"
    ).distinct()
    shapes = constant_array(
        collect_rows(shapes, "rule shapes"), shapes.schema.simpleString()
    )

    def build_candidate(shape: Column) -> Column:
        labels = F.slice(split("host", r"\."), -shape.depth, shape.depth)
        rule = concat(array_join(labels, "."), left("path", shape.length))
        fields = {
            "size": F.length(rule),
            "depth": shape.depth,
            "verdict": shape.verdict,
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()), rule.alias("rule")
        )

    applicable = F.filter(
        shapes, lambda shape: (shape.depth <= depth) & (shape.length <= length)
    )
    return transform(applicable, build_candidate)


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat_ws(" ", verdict, rule)


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
