"""Compare order-dependent operators with brute-force results on skewed data with one hot key."""

import math
import random
from fractions import Fraction

from deskroute.operators.ordering import (
    exact_quantiles,
    with_running_totals,
    with_next_event,
)
from deskroute.schemas import DOUBLE, INSTANT, LONG, TEXT, make_schema
from tests.support import assert_same_rows, at, make_df

KEYS = ["hot"] * 6 + ["a", "b", None]


def test_running_totals(spark):
    rng = random.Random(1)
    key_value_pairs = {
        (rng.choice(KEYS), 1 - 10.0 ** -rng.uniform(-1, 16)) for _ in range(600)
    }
    rows = [
        {"key": key, "value": value, "n": rng.randint(1, 9)}
        for key, value in key_value_pairs
    ]
    expected = [
        {
            **row,
            "running_n": sum(
                r["n"]
                for r in rows
                if r["key"] == row["key"] and r["value"] <= row["value"]
            ),
            "total_n": sum(r["n"] for r in rows if r["key"] == row["key"]),
        }
        for row in rows
    ]
    counts_df = make_df(spark, rows, make_schema(key=TEXT, value=DOUBLE, n=LONG))
    assert_same_rows(with_running_totals(counts_df, ["key"], "value", ["n"]), expected)


def test_exact_quantiles_with_many_ties(spark):
    rng = random.Random(2)
    rows = [
        {"key": rng.choice(KEYS), "value": rng.choice([1.0, 1.0, 0.0, rng.random()])}
        for _ in range(900)
    ]
    rows.append({"key": "alone", "value": -4.0})
    levels = {"low": Fraction(1, 3), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for key in {row["key"] for row in rows}:
        values = sorted(row["value"] for row in rows if row["key"] == key)
        quantiles = {
            name: values[math.ceil(len(values) * level) - 1]
            for name, level in levels.items()
        }
        expected.append(
            {
                "key": key,
                "rows": len(values),
                "mean": sum(values) / len(values),
                **quantiles,
            }
        )
    values_df = make_df(spark, rows, make_schema(key=TEXT, value=DOUBLE))
    assert_same_rows(exact_quantiles(values_df, ["key"], "value", levels), expected)


def test_next_event_is_the_first_at_or_after_each_point(spark):
    rng = random.Random(3)

    def generate_rows(count):
        return [
            {
                "key": rng.choice(KEYS),
                "at": at(minutes=20 * rng.randint(-30, 30)),
                "n": n,
            }
            for n in range(count)
        ]

    points = generate_rows(300)
    events = generate_rows(60)

    def find_next_event(point):
        candidates = [e for e in events if point["key"] and e["key"] == point["key"]]
        candidates = [(e["at"], e["n"]) for e in candidates if e["at"] >= point["at"]]
        return min(candidates)[1] if candidates else None

    schema = make_schema(key=TEXT, at=INSTANT, n=LONG)
    input_dfs = make_df(spark, points, schema), make_df(spark, events, schema)
    matched_df = with_next_event(*input_dfs, "key", "at")
    expected = [{"n": point["n"], "event": find_next_event(point)} for point in points]
    assert_same_rows(matched_df.selectExpr("n", "event.n AS event"), expected)
