"""Test decontamination against brute-force Smith-Waterman alignment of all pairs. Benchmark items are synthetic."""

import random
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmart.llm import contamination
from dealmart.llm.alignment import align
from dealmart.llm.contamination import drop_contaminated, find_leaks, mark_contaminated
from dealmart.llm.queries import benchmark_contamination
from tests.comparison import to_sorted_tuples
from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    generate_text,
    read_sample_table,
)


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_alignment_matches_reference_score(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_seeded_search_matches_all_pairs_alignment(any_session):
    rng = random.Random(3)
    items = [generate_words(rng, rng.randint(20, 50)) for _ in range(6)]
    variants = [
        apply_random_edits(rng, item, len(item) * percent // 100)
        for item in items
        for percent in (0, 10, 25, 35)
    ]
    variants += [item[:length] for item in items for length in (4, 13)] + [
        rng.sample(item, len(item)) for item in items
    ]
    texts = [
        generate_words(rng, rng.randint(0, 300)) + variant + generate_words(rng, 20)
        for variant in variants
    ]
    scores = [
        (doc_id, item_id, reference_alignment_score(item, text), 2 * len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, score / max_score)
        for doc_id, item_id, score, max_score in scores
        if score >= min(26, max(16, 0.4 * max_score))
    ]
    leaks_df = find_leaks(
        documents(any_session, list(map(" ".join, texts))),
        make_benchmark_df(any_session, list(map(" ".join, items))),
    )
    assert len(expected) >= 28
    assert [row[:3] for row in to_sorted_tuples(leaks_df)] == expected


def test_locates_matches_regardless_of_case_punctuation_or_frequency(spark):
    item = f"école {generate_text(1, 19)}"
    texts = [
        f"{generate_text(2, 400_000)} “{item.upper().replace(' ', ', ')}”",
        *[f"{item} {item}"] * 300,
    ]
    actual = to_sorted_tuples(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, [item]))
    )
    assert actual == [
        (0, 0, 1.0, 400_000, 400_019),
        *[(doc_id, 0, 1.0, 0, 19) for doc_id in range(1, 301)],
    ]


def test_long_item_is_aligned_in_full(spark):
    words = generate_text(1, 6000).split()
    leaks_df = find_leaks(
        documents(spark, [" ".join(["intro", *words[:3000], *words[3012:]])]),
        make_benchmark_df(spark, [" ".join(words)]),
    )
    assert to_sorted_tuples(leaks_df) == [(0, 0, (2 * 5988 - 12) / 12000, 1, 5988)]


def test_long_item_does_not_widen_alignment_windows_of_short_items(spark):
    item = generate_text(1, 20)
    docs_df = documents(
        spark, [f"{generate_text(2, 5000)} {item} {generate_text(3, 5000)}"]
    )
    with mock.patch.object(
        contamination, "_aligned", wraps=contamination._aligned
    ) as alignment_spy:
        leaks_df = find_leaks(
            docs_df, make_benchmark_df(spark, [item, generate_text(4, 6000)])
        )
    assert to_sorted_tuples(leaks_df) == [(0, 0, 1.0, 5000, 5019)]
    assert (
        alignment_spy.call_args.args[0].selectExpr("sum(size(words))").first()[0]
        <= 7 * 20
    )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(any_session):
    item = generate_text(1, 20)
    clean_rows = [
        (None, "fine", "a"),
        (1, "fine", "b"),
        *[(2, text, "c") for text in EDGE_CASE_TEXTS],
    ]
    docs_df = frame(
        any_session,
        [*clean_rows, (None, item, "d"), (1, item, "e"), (1, item, "e")],
        "doc_id bigint, text string, document string",
    )
    benchmark_df = make_benchmark_df(any_session, [None, "", "one", item, item])
    marked_rows = to_sorted_tuples(mark_contaminated(docs_df, benchmark_df))
    assert [row for row in marked_rows if row[1]] == [
        (doc_id, True, 2, 3, 1.0, 0, 19) for doc_id in (None, 1, 1)
    ]
    assert [row[1:] for row in marked_rows if not row[1]] == [
        (False, 0, None, 0.0, None, None)
    ] * len(clean_rows)
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == to_sorted_tuples(frame(any_session, clean_rows, docs_df.schema.toDDL()))


def test_report_flags_only_sample_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize_text(row):
        return "".join(filter(str.isalnum, row["text"].lower()))

    items = list(map(normalize_text, read_sample_table(medium_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_sample_table(medium_dir)
    }
    actual = {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(
            benchmark_contamination(spark, medium_dir)
        ).items()
    }
    assert any(actual.values())
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
