"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from dealmart.llm.license_templates import TEMPLATES
from dealmart.llm.licenses import license_labels, license_score, scan_licenses
from tests.comparison import to_sorted_tuples
from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def word_set(text):
    return set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    blocks = [
        [
            " ".join(
                apply_random_edits(
                    rng, rng.choice(TEMPLATES).text.split(), rng.randint(0, 2)
                )
            )
            for _ in "abc"
        ]
        for _ in range(150)
    ]
    rows_by_id = collect_by_id(
        scan_licenses(
            documents(spark, list(map("\n\n".join, blocks))), threshold=percent / 100
        )
    )
    for doc_id, doc_blocks in enumerate(blocks):
        assert [
            (match.template, match.containment) for match in rows_by_id[doc_id].matches
        ] == [
            (
                template_index,
                len(word_set(block) & template_words) / len(template_words),
            )
            for block in doc_blocks
            for template_index, template_words in enumerate(
                word_set(template.text) for template in TEMPLATES
            )
            if 100 * len(word_set(block) & template_words)
            >= percent * len(template_words)
        ]


def test_labels_come_from_best_matching_template(spark):
    cases = {
        "Released under the MIT License.": (["mit"], 1.0),
        "Released under the Acme License.": ([], 0.0),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 1.0),
        "This work is licensed under the GNU General Public License, version 3.": (
            ["gpl"],
            1.0,
        ),
        "This work is licensed under the GNU Lesser\r\nGeneral Public License.": (
            ["gpl", "lgpl"],
            1.0,
        ),
        "Intro.\n * Provided under the Apache\n * License, Version 2.0\n\nOutro": (
            ["apache-2.0"],
            0.875,
        ),
        "All is well.\nRights matter.\r\nSeats are reserved.": ([], 0.0),
    }
    result_df = scan_licenses(documents(spark, list(cases))).select(
        "doc_id", license_labels(), license_score()
    )
    assert [row[1:] for row in to_sorted_tuples(result_df)] == list(cases.values())


def test_phrases_are_located_in_long_texts_and_never_span_documents(spark):
    texts = [
        f"{generate_text(1, 400_000)}.\nALL rights, reserved; CC-BY cc by",
        "all rights",
        "reserved cc",
        None,
        "by",
    ]
    rows_by_id = collect_by_id(scan_licenses(documents(spark, texts).coalesce(1)))
    assert sorted(map(tuple, rows_by_id[0].phrases)) == [
        ("cc-by", 400_003),
        ("cc-by", 400_005),
        ("reserved", 400_000),
    ]
    assert [
        (match.label, match.first_word, match.last_word)
        for match in rows_by_id[0].matches
    ] == [("reserved", 400_000, 400_006)]
    assert [rows_by_id[doc_id][1:] for doc_id in (1, 2, 3, 4)] == [
        (2, [], []),
        (2, [], []),
        (0, [], []),
        (1, [], []),
    ]


def test_handles_edge_case_rows_without_templates(spark):
    docs_df = frame(
        spark,
        [(None, text, "x") for text in EDGE_CASE_TEXTS * 2],
        "doc_id bigint, text string, matches string",
    )
    assert sorted(
        row.n_words for row in scan_licenses(docs_df, templates=()).collect()
    ) == sorted([0, 0, 0, 1, 2, 4, 1, 6] * 2)
