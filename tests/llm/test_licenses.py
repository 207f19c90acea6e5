import random
import re

import pytest

from deskroute.llm import license_texts
from deskroute.llm.license_markup import compile_template
from deskroute.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_formatted_plan

# The copyright holder is fictional.
MIT = """Copyright (c) 2031 Quux Widgets and friends

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

EXPECTED_LABELS = {
    MIT: ["mit"],
    "// " + MIT.lower().replace("\n", "\n// "): ["mit"],
    MIT.partition("\n")[2].replace("THE AUTHORS OR COPYRIGHT HOLDERS", "QUUX"): ["mit"],
    MIT.replace("notice shall", "notice (including the next paragraph) shall"): ["mit"],
    MIT.replace("without restriction", "with restriction"): [],
    MIT.replace("sublicense, ", ""): [],
    MIT.replace("sell copies", "sell no copies"): [],
    MIT[:-10]: [],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "a Creative Commons Attribution-ShareAlike 3.0 licence": ["cc-by-sa-3.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License": ["lgpl-2.1"],
    "She was licensed under the old rules at MIT.": [],
}


def test_only_optional_and_replaceable_text_may_differ(spark):
    scanned_df = scan_licenses(
        documents(spark, EXPECTED_LABELS), license_texts.common_licenses()
    )
    rows = scanned_df.collect()
    assert [[match.label for match in row.matches] for row in rows] == [
        *EXPECTED_LABELS.values()
    ]
    assert rows[0].coverage == 1 and rows[-1].coverage == 0


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        (
            "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> a",
            "a(bc?)?a",
        ),
        (
            'a <<var;match=".{1,3}">> b <<var;name="x";match=".{0,1}">> c c',
            "a.{1,3}b.?cc",
        ),
        (
            '<<beginOptional>>c<<endOptional>> <<var;match="a a|b|a b c">> c a',
            "c?(aa|b|abc)ca",
        ),
        ('b b <<var;match=".+">> a a a <<beginOptional>>b<<endOptional>>', "bb.+aaab?"),
    ],
)
def test_automaton_matches_equivalent_regex(spark, markup, pattern):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(600)]
    input_df = documents(spark, map(" ".join, texts))
    rows = scan_licenses(input_df, [compile_template("t", "t", markup)]).collect()
    assert any(row.matches for row in rows)
    for text, row in zip(texts, rows, strict=True):
        assert bool(row.matches) == bool(re.search(pattern, text)), text
        assert all(
            re.fullmatch(pattern, text[m.first_word :][: m.n_words])
            for m in row.matches
        )


def test_match_spans_for_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(0, 200_000) + " (CC-BY 4.0)"
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "ends in CC", "BY 4.0", long_text])
    )
    scanned_df = scan_licenses(
        input_df.union(input_df).coalesce(1), license_texts.common_licenses()
    )
    assert "Exchange" not in get_formatted_plan(scanned_df)
    *other_rows, long_row = rows = scanned_df.collect()[:10]
    assert scanned_df.collect() == rows * 2
    assert [(row.n_words, row.coverage) for row in other_rows[:4]] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
    ]
    assert not any(row.matches for row in other_rows)
    (match,) = long_row.matches
    assert (match.first_word, match.n_words) == (200_000, 4)
    assert long_text.encode()[match.start_byte : match.end_byte] == b"CC-BY 4.0"


def test_no_documents_or_no_templates_returns_no_matches(spark):
    assert (
        scan_licenses(documents(spark, []), license_texts.common_licenses()).collect()
        == []
    )
    assert scan_licenses(documents(spark, ["cc by"]), []).collect() == [(0, 2, 0, [])]


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        '<<var;match=".+">> a',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template t"):
        compile_template("t", "t", markup)
