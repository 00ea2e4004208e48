"""Reports over ``deal_stage_stays``: stage durations, transitions and win probabilities."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import day_of
from dealmart.functions.columns import null_to_zero, sum_where
from dealmart.operators.graph import absorption_probabilities
from dealmart.operators.ordering import build_cumulative_distribution, quantile
from dealmart.sources.scratch import materialize


def duration_stats(stays: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum duration per stage and entry quarter."""
    quarter = F.trunc(day_of("entered_at"), "quarter").alias("quarter")
    histogram = stays.groupBy("stage_id", quarter, "seconds").agg(
        F.count("*").alias("stays")
    )
    ended_count = sum_where(F.isnotnull("seconds"), "stays")
    return (
        build_cumulative_distribution(
            histogram, ["stage_id", "quarter"], "seconds", "stays"
        )
        .groupBy("stage_id", "quarter")
        .agg(
            ended_count.alias("ended_stays"),
            sum_where(F.isnull("seconds"), "stays").alias("ongoing_stays"),
            F.try_divide(
                F.sum(F.col("seconds").cast("double") * F.col("stays")), ended_count
            ).alias("mean_seconds"),
            quantile("seconds", Fraction(1, 2)).alias("median_seconds"),
            quantile("seconds", Fraction(9, 10)).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def transition_matrix(stays: DataFrame) -> DataFrame:
    """Compute the distribution of transitions from each stage to other stages, ``won`` and ``lost``."""
    ending = F.col("ending")
    target = F.when(ending == "moved", F.col("next_stage_id").cast("string")).otherwise(
        ending
    )
    totals = (
        stays.where(ending != "ongoing")
        .groupBy("deal_id", "stage_id", target.alias("target"))
        .agg(
            F.count("*").alias("stays"),
            F.sum("seconds").cast("double").alias("seconds"),
        )
        .groupBy("stage_id", "target")
        .agg(
            F.sum("stays").alias("transitions"),
            F.count("*").alias("deals"),
            F.sum("seconds").alias("seconds"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("stage_id")
    )
    return totals.withColumns(
        {"share": share, "mean_seconds": F.col("seconds") / F.col("transitions")}
    ).drop("seconds")


def win_probability(stays: DataFrame) -> DataFrame:
    """Estimate win probability and expected wins per stage from a Markov chain of historical transitions."""
    ending = F.col("ending")
    counts = materialize(
        stays.groupBy("stage_id", "ending", "next_stage_id").agg(
            F.count("*").alias("stays")
        )
    )
    stage_totals = counts.groupBy("stage_id").agg(
        sum_where(ending != "ongoing", "stays").alias("ended_stays"),
        sum_where(ending == "ongoing", "stays").alias("open_deals"),
    )
    transitions = (
        counts.where(ending.isin("moved", "won"))
        .join(stage_totals, "stage_id")
        .select(
            F.col("stage_id").alias("state"),
            F.when(ending == "moved", F.col("next_stage_id")).alias("next_state"),
            (F.col("stays") / F.col("ended_stays")).alias("share"),
        )
    )
    probability = null_to_zero("chance")
    return stage_totals.join(
        absorption_probabilities(transitions),
        F.col("stage_id") == F.col("state"),
        "left",
    ).select(
        "stage_id",
        "ended_stays",
        probability.alias("win_probability"),
        "open_deals",
        (F.col("open_deals") * probability).alias("expected_wins"),
    )
