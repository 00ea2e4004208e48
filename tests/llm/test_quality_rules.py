"""Test calibrated quality rules. The noise in the test texts is intentional."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dealmart.llm.quality_rules import (
    QualityPolicy,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    evaluate_quality,
)
from dealmart.llm.queries import read_table
from tests.comparison import to_sorted_tuples
from tests.helpers import frame
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_symbols(count):
    return f"{generate_text(1, 100)}{'#' * count}"


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (900, 20_000)]
    result_df = frame(spark, cases, "k bigint, n bigint").select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    for k, n, actual in to_sorted_tuples(result_df):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_each_stratum_requires_enough_labels_for_bonferroni_correction(spark):
    # With three strata and no rejected documents, 0.95 ** n <= 0.05 / 3 first holds for n = 80.
    langs = ["enough"] * 80 + ["too few"] * 79 + [None] * 80
    rows = [
        (doc_id, make_text_with_symbols(0), lang) for doc_id, lang in enumerate(langs)
    ]
    labels = [(doc_id, 1) for doc_id in range(len(langs))] * 2 + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    calibration_df = calibrate(
        frame(spark, rows * 2, DOCUMENTS_SCHEMA), frame(spark, labels, LABELS_SCHEMA)
    )
    assert to_sorted_tuples(calibration_df.select("stratum", "n_good", "n_bad")) == [
        ('{"lang":"enough"}', 80, 0),
        ('{"lang":null}', 80, 0),
    ]
    low_quality_df = frame(
        spark,
        [
            (doc_id, make_text_with_symbols(300), lang)
            for doc_id, lang in enumerate(["enough", "too few", None, "new"])
        ],
        DOCUMENTS_SCHEMA,
    )
    result_df = evaluate_quality(low_quality_df, calibration_df).select(
        "doc_id", "kept", "failed_rules"
    )
    assert to_sorted_tuples(result_df) == [
        (0, False, ["symbols"]),
        (1, True, []),
        (2, False, ["symbols"]),
        (3, True, []),
    ]


def test_false_rejection_rate_stays_within_limit_when_bad_documents_lower_cutoff(
    any_session,
):
    rng = random.Random(2)
    spreads = {"tidy": 10, "mixed": 40, "rough": 100}
    rows = [(lang, int(rng.random() < 0.5)) for lang in spreads for _ in range(1200)]
    texts = [
        make_text_with_symbols(rng.randrange(spreads[lang] * (1 if is_good else 3)))
        for lang, is_good in rows
    ]
    docs_df = frame(
        any_session,
        [
            (doc_id, text, lang)
            for doc_id, (text, (lang, _)) in enumerate(zip(texts, rows))
        ],
        DOCUMENTS_SCHEMA,
    )
    labels_df = frame(
        any_session,
        [(doc_id, is_good) for doc_id, (_, is_good) in enumerate(rows)],
        LABELS_SCHEMA,
    )
    cutoffs = dict(
        calibrate(docs_df, labels_df)
        .select(F.get_json_object("stratum", "$.lang"), "cutoffs.symbols")
        .collect()
    )
    for lang, spread in spreads.items():
        assert (
            sum(count / 100 > cutoffs[lang] for count in range(spread)) / spread <= 0.05
        )
        assert cutoffs[lang] < 1.3 * spread / 100


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    policy = QualityPolicy(strata=())
    evaluated_df = evaluate_quality(
        docs_df, calibrate(docs_df, labels_df.where("doc_id % 2 = 0"), policy), policy
    )
    held_out = (
        evaluated_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .select("quality", "base_failed", "kept")
        .collect()
    )
    for quality in (0, 1):
        predictions = [
            row.kept
            for row in held_out
            if row.quality == quality and not row.base_failed
        ]
        assert predictions.count(bool(quality)) >= 0.95 * len(predictions) > 0


def test_base_rule_boundaries_and_column_name_collisions(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        generate_text(1, 50),
        half_repeated,
        generate_text(1, 49),
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}",
        None,
        "",
    ]
    rows = [(None, text, None, "a", "b") for text in texts * 2]
    docs_df = frame(spark, rows, f"{DOCUMENTS_SCHEMA}, kept string, words string")
    filtered_df = drop_low_quality(
        docs_df, calibrate(docs_df, frame(spark, [], LABELS_SCHEMA))
    )
    assert to_sorted_tuples(filtered_df) == sorted(rows[:2] * 2, key=lambda row: row[1])
