"""ML models exposed as queries over ``folder``, which is a warehouse or a folder of raw Parquet extracts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealmart.learning import deal_predictions, volume_forecast, working_styles
from dealmart.learning.checkpoints import deal_checkpoints
from dealmart.models.catalog import Catalog

TRAINING_CUTOFF = datetime(2024, 1, 1)


def _load_checkpoints(
    spark: SparkSession, folder: str, learn_before: datetime
) -> DataFrame:
    catalog = Catalog.open(spark, folder)
    return deal_checkpoints(catalog.custom_log, catalog["stg_activities"], learn_before)


def deal_win_model(
    spark: SparkSession, folder: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on earlier deals and predict win probability for later deals still open after three weeks."""
    return deal_predictions.predict_wins(_load_checkpoints(spark, folder, learn_before))


def deal_close_time_model(
    spark: SparkSession, folder: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on earlier deals and predict days to close for later deals still open after three weeks."""
    return deal_predictions.predict_close_times(
        _load_checkpoints(spark, folder, learn_before)
    )


def rep_activity_segments(
    spark: SparkSession, folder: str, segments: int = 4, min_activities: int = 20
) -> DataFrame:
    """Segment sales reps by activity mix, excluding those with too few activities."""
    catalog = Catalog.open(spark, folder)
    mixes = working_styles.activity_mixes(
        catalog["stg_activities"], catalog["dim_activity_types"], min_activities
    )
    return working_styles.segment_users(mixes, segments)


def activity_volume_forecast(
    spark: SparkSession, folder: str, start: date = date(2024, 11, 4), days: int = 28
) -> DataFrame:
    """Forecast daily activity volume by type for staffing."""
    catalog = Catalog.open(spark, folder)
    return volume_forecast.forecast_volume(
        catalog["stg_activities"], catalog["dim_activity_types"], start, days
    )
