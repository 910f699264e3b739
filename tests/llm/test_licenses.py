"""Tests for license scanning. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

from paysieve.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("min_percent", [50, 75, 100])
def test_template_matches_equal_brute_force_containment(spark, min_percent):
    rng = random.Random(min_percent)
    vocab = [f"w{n}" for n in range(25)]

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices(vocab, range(1, 26), k=rng.randint(1, max_words)))

    templates = {random_text(12): f"label{n}" for n in range(15)}
    texts = [[random_text(30) for _ in range(4)] for _ in range(60)]
    expected = []
    for blocks in texts:
        candidates = [
            (
                block_index,
                template,
                len(template_words & set(block.split())) / len(template_words),
            )
            for block_index, block in enumerate(blocks)
            for template in sorted(templates)
            if (template_words := set(template.split()))
        ]
        expected.append(
            [match for match in candidates if match[2] >= min_percent / 100]
        )

    docs = documents(spark, map("\n\n".join, texts))
    actual = collect_by_doc_id(
        scan_licenses(docs, templates, {}, min_percent), "matches"
    )
    assert [
        [(m.block, m.template, m.containment) for m in row] for row in actual
    ] == expected
    assert sum(map(len, expected)) > 50


def test_detects_wrapped_or_reworded_notices_and_prefers_most_specific_license(spark):
    cases = {
        "Licensed under CC BY-SA 4.0.": (["cc-by-sa"], 1),
        "Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0.": (
            ["cc-by", "cc-by-nc"],
            1,
        ),
        "under version 3 of the GNU Lesser\r\nGeneral Public License": (["lgpl-3"], 1),
        "This is free software, unencumbered, released into the public domain": (
            ["unlicense"],
            10 / 11,
        ),
        f"{generate_text(1, 50_000)}.\nALL RIGHTS RESERVED": (
            ["all-rights-reserved"],
            1,
        ),
        f"{generate_text(2, 300_000)} under the MIT license": (["mit"], 1),
        "All is well.\nYour rights.\nA reserved seat.": ([], 0),
        "Released under the Frobnitz License.": ([], 0),
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "labels", "score"
    ) == list(cases.values())


def test_returns_one_result_per_null_empty_or_duplicate_row(spark):
    notice = "Released under the MIT License"
    rows = [(None, notice), (1, notice), (1, notice), (2, None), (3, "")]
    scanned = scan_licenses(with_clashing_columns(make_df(spark, "documents", rows)))
    assert collect_by_doc_id(scanned, "n_words", "labels") == [
        *[(5, ["mit"])] * 3,
        (0, []),
        (0, []),
    ]
    assert [len(matches) for matches in collect_by_doc_id(scanned, "matches")] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_matches_phrases_without_templates(spark):
    scanned = scan_licenses(documents(spark, ["a a a", "a"]), {}, {"a a": "twice"})
    assert [
        [position.word for position in row]
        for row in collect_by_doc_id(scanned, "places")
    ] == [[0, 1], []]
