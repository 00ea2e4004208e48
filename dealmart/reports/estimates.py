"""Approximate aggregates from fixed-size sketches, built per partition to avoid shuffling input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.calendar import days_between, month_of
from dealmart.functions.columns import null_to_zero
from dealmart.models.deal_log import DealLog
from dealmart.operators.reshape import drop_null_rows, union_by_name
from dealmart.operators.timeline import last_non_null

# 2^14 registers: a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1/10,000.
_QUANTILE_ACCURACY = 10_000
_AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_monthly_sketches(
    stg_deal_changes: DataFrame, activities: DataFrame
) -> DataFrame:
    """Count timestamped events per month and build HyperLogLog sketches of their deal and user IDs."""
    events = union_by_name(
        [
            stg_deal_changes.select(month_of("change_time").alias("month"), "deal_id"),
            activities.select(
                month_of("activity_timestamp").alias("month"), "deal_id", "user_id"
            ),
        ]
    )
    return (
        drop_null_rows(events, "month")
        .groupBy("month")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("deal_id", _HLL_LG_CONFIG_K).alias("deals"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def estimate_active_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct deals and users per month, per year and overall by merging ``build_monthly_sketches`` output."""
    year = F.format_string("%04d", F.year("month"))
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    distinct_counts = [
        null_to_zero(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(
            f"active_{name}"
        )
        for name in ("deals", "users")
    ]
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(F.sum("events").alias("events"), *distinct_counts)


def estimate_age_quantiles(log: DealLog) -> DataFrame:
    """Summarize deal age in days at each stage change, per stage: exact min and max, and approximate quantiles."""
    changes = (
        log.timeline("add_time_event", "stage_id_event")
        .measure(created_at=last_non_null("add_time_event"))
        .rows()
    )
    ages = changes.select(
        F.col("stage_id_event").alias("stage_id"),
        days_between("created_at", "valid_from").alias("age"),
    ).dropna()
    quantiles = F.percentile_approx(
        "age", list(_AGE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return ages.groupBy("stage_id").agg(
        F.count("*").alias("events"),
        F.min("age").alias("min_days"),
        *[quantiles[index].alias(name) for index, name in enumerate(_AGE_QUANTILES)],
        F.max("age").alias("max_days"),
    )


def find_heavy_hitters(ids: DataFrame, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a single-column DataFrame's non-null rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts each candidate and groups all other values into one bucket.
    """
    key = F.col("key_value")
    ids = drop_null_rows(ids.toDF("key_value"), "key_value")
    candidates = ids.freqItems(["key_value"], min_share / 2).select(
        F.explode("key_value_freqItems").alias("candidate")
    )
    counts = (
        ids.join(F.broadcast(candidates), key == F.col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    totals = counts.select(
        F.col("candidate").alias("key_value"),
        F.sum("count").over(Window.partitionBy()).alias("source_rows"),
        F.col("count").alias("estimated_rows"),
    )
    return totals.where(
        key.isNotNull() & (F.col("estimated_rows") / F.col("source_rows") >= min_share)
    )
