"""Quality rules with cutoffs calibrated on labelled documents. Uses only built-in Spark functions.

Every rule has a default cutoff. A candidate scales all cutoffs by one multiplier, the *slack*, from a grid that is
fixed before any label is seen, so all labels serve as the holdout. For each stratum and slack, an exact binomial
test checks whether the false rejection rate could exceed ``max_risk``. The grid is tested as a fixed sequence, from
lenient to strict, and the significance level is split equally across strata (Bonferroni). The bound therefore holds
in all strata simultaneously at the stated confidence. See Angelopoulos et al., "Learn then Test" (2021).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.columns import with_pushdown_barrier, sum_where
from dealmart.llm.quality_signals import with_signals
from dealmart.llm.rows import pack_original_rows, unpack_original_rows
from dealmart.operators.joins import lookup_join, prefilter_by_join_key, salted_join
from dealmart.sources.scratch import materialize


class Rule(NamedTuple):
    """Rejects a document whose ratio of two signals is above the cutoff."""

    name: str
    count: str
    per: str
    customary_cutoff: float

    def load(self) -> Column:
        """Return the ratio divided by the default cutoff, which is the minimum slack at which the document passes."""
        return (
            F.coalesce(F.try_divide(self.count, self.per), F.lit(0.0))
            / self.customary_cutoff
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.15),
    Rule("digits", "n_digits", "word_chars", 0.15),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.3),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for two fixed base rules and the calibrated ``rules`` applied to documents that pass them.

    ``max_risk`` bounds the false rejection rate in each stratum, among good documents that pass the base rules.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    rules: Sequence[Rule] = RULES
    slacks: Sequence[float] = tuple(2 ** (step / 4) for step in range(-8, 17))
    strata: Sequence[str] = ("lang",)
    max_risk: float = 0.05
    confidence: float = 0.95

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_percent * n_words
        )

    def stratum(self) -> Column:
        """Return a non-null stratum key, so that null values form a stratum of their own."""
        return F.to_json(F.struct(*self.strata), {"ignoreNullFields": "false"}).alias(
            "stratum"
        )


def calibrate(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Select each stratum's ``slack`` and return it with the resulting ``cutoffs`` and test statistics.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad, for a random sample of the documents.
    Among slacks that pass the test, the one with the fewest misclassifications is selected (the median on ties).
    Strata with too few good labels for any slack to pass are omitted. Null labels and ids are ignored, a document
    with conflicting labels counts as good, and duplicate rows count once.
    """
    any_good = F.max(F.col("quality") == 1).alias("good")
    labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(any_good)
    labelled = with_signals(
        prefilter_by_join_key(
            documents.select("doc_id", "text", policy.stratum()), labels, "doc_id"
        )
    )
    min_slack = F.array_max(F.array(*[rule.load() for rule in policy.rules]))
    scored = materialize(
        labelled.select(
            "doc_id", "stratum", F.when(~policy.base_failed(), min_slack).alias("load")
        )
    )
    holdout = salted_join(scored.dropna().distinct(), labels, ["doc_id"], "inner")

    slack_grid = F.lit(sorted(map(float, policy.slacks)))
    n_rejecting_slacks = F.size(
        F.filter(slack_grid, lambda slack: F.col("load") > slack)
    ).alias("too_strict")
    histogram = holdout.groupBy("stratum", "good", n_rejecting_slacks).count()
    is_good = F.col("good")
    is_rejected = F.col("rung") < F.col("too_strict")
    slack_stats = materialize(
        histogram.select("*", F.posexplode(slack_grid).alias("rung", "slack"))
        .groupBy("stratum", "slack")
        .agg(
            sum_where(is_good, "count").alias("n_good"),
            sum_where(is_good & is_rejected, "count").alias("good_rejected"),
            sum_where(~is_good, "count").alias("n_bad"),
            sum_where(~is_good & ~is_rejected, "count").alias("bad_kept"),
        )
    )

    # Rejections grow monotonically with strictness, so the passing tests form a prefix of the sequence.
    alpha = (1 - policy.confidence) / max(
        1, slack_stats.select("stratum").distinct().count()
    )
    tested = slack_stats.withColumn(
        "p_value",
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), policy.max_risk),
    )
    by_stratum = Window.partitionBy("stratum")
    error_rank = F.rank().over(
        by_stratum.orderBy(F.col("good_rejected") + F.col("bad_kept"))
    )
    best = (
        tested.where(F.col("p_value") <= alpha)
        .withColumn("place", error_rank)
        .where("place = 1")
    )
    is_median = F.row_number().over(by_stratum.orderBy(F.desc("slack"))) == F.ceil(
        F.count("*").over(by_stratum) / 2
    )
    cutoffs = F.struct(
        *[
            (F.col("slack") * rule.customary_cutoff).alias(rule.name)
            for rule in policy.rules
        ]
    )
    return materialize(
        best.withColumn("place", is_median)
        .where("place")
        .drop("place")
        .withColumn("cutoffs", cutoffs)
    )


def evaluate_quality(
    documents: DataFrame,
    calibration: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return ``doc_id``, the ``with_signals`` counts, ``base_failed``, ``failed_rules`` and ``kept`` for each row.

    Null and empty texts fail the base rules. Only the base rules apply to strata missing from ``calibration``.
    A ratio equal to its cutoff passes. Duplicate rows and null ids are evaluated like any other row.
    """
    return _apply_rules(
        documents.select("doc_id", "text", policy.stratum()), calibration, policy
    ).drop("text", "stratum")


def drop_low_quality(
    documents: DataFrame,
    calibration: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input columns regardless of their names."""
    evaluated = _apply_rules(
        pack_original_rows(documents, "text", policy.stratum()), calibration, policy
    )
    return unpack_original_rows(
        evaluated.withColumn("kept", with_pushdown_barrier("kept")).where("kept")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= successes). Terms are summed in log space to avoid underflow."""
    log_odds = math.log(probability) - math.log1p(-probability)

    def make_state(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k) + log_odds
        return make_state(
            log_term,
            F.greatest(log_term, acc["total"])
            + F.log1p(F.exp(-F.abs(log_term - acc["total"]))),
        )

    log_p_zero = trials * math.log1p(-probability)
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(counts, make_state(log_p_zero, log_p_zero), add_term)["total"]
    )


def _apply_rules(
    df: DataFrame, calibration: DataFrame, policy: QualityPolicy
) -> DataFrame:
    signals = with_signals(
        lookup_join(df, calibration.select("stratum", "slack"), ["stratum"])
    )
    failed = F.array_compact(
        F.array(
            *[F.when(rule.load() > F.col("slack"), rule.name) for rule in policy.rules]
        )
    )
    evaluated = signals.withColumns(
        {"base_failed": policy.base_failed(), "failed_rules": failed}
    ).drop("slack")
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
