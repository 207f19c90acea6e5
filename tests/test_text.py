"""Tests for text cleaning, tokenization, and hashing. The malformed inputs are synthetic."""

import random
import re
import sys

import pytest
from pyspark.sql.functions import lit

from deskroute.functions import text
from deskroute.operators.cleaning import (
    JoinedStopList,
    StopList,
    summarize,
    with_rule_outputs,
)
from deskroute.operators.features import Hashing, with_tokens
from deskroute.runtime import limits
from deskroute.schemas import LONG, STOP_WORD_SCHEMA, TEXT, make_schema
from tests.support import make_df, rows_of, session_settings

STOP_WORDS = ["dear", "please", "and", "br", "Road", "a b", "it's"]


def texts(spark, descriptions):
    rows = (
        {"id": index, "description": value} for index, value in enumerate(descriptions)
    )
    return make_df(spark, rows, make_schema(id=LONG, description=TEXT, assignee=TEXT))


def column(df, name):
    return [
        row[name]
        for row in sorted(rows_of(df.select("id", name)), key=lambda r: r["id"])
    ]


def reference_clean_text(value: str) -> str:
    value = value.lower().replace('"', " ").replace("<br />", " ")
    letters = "".join(char if "a" <= char <= "z" else " " for char in value)
    return " ".join(
        w for w in re.sub(" [a-z] ", " ", letters).split() if w not in STOP_WORDS
    )


@pytest.mark.parametrize(
    ("rule", "given", "expected"),
    [
        (text.lowercase, "Road ÉЖ", "road éж"),
        (text.strip_quotes, "\"a\" 'b'", " a  'b'"),
        (text.strip_line_break_tags, "a<br />b<br/>c<BR />", "a b<br/>c<BR />"),
        (text.strip_symbols, "Aé1😡\nb", "A 1  b"),
        (text.strip_digits, "rt05x", "rt  x"),
        (text.drop_single_letters, "a xx a b c yy z", "a xx b yy z"),
        (text.collapse_spaces, "  a   b\t\tc ", " a b\t\tc "),
        (text.trim_text, "  a b\t ", "a b\t"),
    ],
)
def test_each_cleaning_rule_in_isolation(spark, rule, given, expected):
    assert spark.range(1).select(rule(lit(given))).first()[0] == expected


def test_cleans_known_inputs(spark):
    cases = {
        "Dear sir, please fix ROAD!!": "sir fix road",
        "road<BR />hole": "road hole",
        "road<br/>hole": "road hole",
        "<div>road</div>": "div road div",
        "xx a b c yy": "xx b yy",
        "xx a  b yy": "xx yy",
        "a road b": "a road b",
        " a road b ": "road",
        "café résumé": "caf sum",
        "hole hole and hole": "hole hole hole",
        "dear and please": "",
        "12345": "",
        None: "",
    }
    cleaned_df = summarize(texts(spark, cases), StopList(STOP_WORDS))
    assert column(cleaned_df, "description") == list(cases.values())
    assert set(column(cleaned_df, "assignee")) == {""}


def test_fused_cleaning_matches_sequential_rules(spark):
    fragments = [
        *'abXY  \t\n"<>/1é😡İKΣ',
        "<br />",
        "<BR",
        '<br"/>',
        "br />",
        "and",
        " x ",
    ]
    rng = random.Random(3)
    values = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)
    ]
    expected = [reference_clean_text(value) for value in values]
    input_df = texts(spark, values)
    stop_list = StopList(STOP_WORDS)
    assert column(summarize(input_df, stop_list), "description") == expected
    assert (
        column(with_rule_outputs(input_df, stop_list), "remove_stopwords") == expected
    )


def test_preserves_characters_that_lowercase_to_ascii(spark):
    characters = (chr(code_point) for code_point in range(128, sys.maxunicode + 1))
    values = [f"ab{char}cd" for char in characters if re.search("[a-z]", char.lower())]
    cleaned_df = summarize(texts(spark, values), StopList())
    assert column(cleaned_df, "description") == [
        reference_clean_text(value) for value in values
    ]


def test_large_stop_list_uses_join_with_same_result(spark):
    values = ["dear road and road", "dear road and road", "and", None, "hole"]
    stop_words_df = make_df(
        spark, ({"word": word} for word in STOP_WORDS * 2), STOP_WORD_SCHEMA
    )
    with session_settings(spark, {limits.MAX_INLINE_STOP_WORDS.setting: 3}):
        stop_list = StopList.from_table(stop_words_df)
    assert isinstance(stop_list, JoinedStopList)
    cleaned_df = summarize(texts(spark, values), stop_list)
    assert column(cleaned_df, "description") == [
        "road road",
        "road road",
        "",
        "",
        "hole",
    ]


def test_tokenization_preserves_leading_and_interior_empty_tokens(spark):
    cases = {
        "": [""],
        " ": [],
        " A  b ": ["", "a", "", "b"],
        "a\tB.\xa0c": ["a", "b.\xa0c"],
    }
    assert column(with_tokens(texts(spark, cases)), "tokens") == list(cases.values())


def test_hashes_terms_to_expected_buckets(spark):
    hashed_df = Hashing().with_bucket(texts(spark, ["", "water"]), "description")
    assert column(hashed_df, "bucket") == [3372, 2589]
