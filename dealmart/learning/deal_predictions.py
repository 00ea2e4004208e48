"""Predict deal win probability and time to close from ``deal_checkpoints``.

Both models are linear. They train in a few passes regardless of the number of deals and, unlike tree
models that use sampling, do not depend on how the training data is partitioned.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import flag, null_to_zero

_L2_REG_PARAM = 1e-3
# Number of hash buckets for the channel feature.
_CHANNEL_FEATURES = 1024


def predict_wins(checkpoints: DataFrame) -> DataFrame:
    """Predict ``win_probability`` for each non-training deal, including the ``won`` label for evaluation."""
    won = F.when(F.col("status") != "open", flag(F.col("status") == "won"))
    train_df, predict_df = _split_train_and_predict(checkpoints.withColumn("won", won))
    probability = F.lit(0.5)
    if train_df.agg(F.min("won") < F.max("won")).first()[0]:
        predict_df = (
            LogisticRegression(labelCol="won", regParam=_L2_REG_PARAM)
            .fit(train_df)
            .transform(predict_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return predict_df.select(
        "deal_id", "checkpoint_at", "won", probability.alias("win_probability")
    )


def predict_close_times(checkpoints: DataFrame) -> DataFrame:
    """Return ``predicted_days`` to close for each non-training deal, with ``actual_days`` if it has closed.

    The model is fit on the square root of the days to reduce skew. The squared prediction then
    approximates the median, which minimizes absolute error.
    """
    train_df, predict_df = _split_train_and_predict(
        checkpoints.withColumn("root_days", F.sqrt("days_to_close"))
    )
    predicted_days = F.lit(0.0)
    if not train_df.isEmpty():
        predict_df = (
            LinearRegression(
                labelCol="root_days", regParam=_L2_REG_PARAM, solver="normal"
            )
            .fit(train_df)
            .transform(predict_df)
        )
        predicted_days = F.greatest("prediction", F.lit(0.0)) ** 2
    actual_days = F.col("days_to_close").alias("actual_days")
    return predict_df.select(
        "deal_id", "checkpoint_at", actual_days, predicted_days.alias("predicted_days")
    )


def _split_train_and_predict(checkpoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble ``features`` and return the closed training deals and the deals to score."""
    is_training_row = F.col("is_example") & (F.col("status") != "open")
    hashed_df = FeatureHasher(
        numFeatures=_CHANNEL_FEATURES, inputCols=["channel"], outputCol="channels"
    ).transform(checkpoints)
    assembler = VectorAssembler(
        inputCols=["measures", "channels"], outputCol="features"
    )
    features_df = assembler.transform(_with_numeric_features(hashed_df))
    return features_df.where(is_training_row), features_df.where(~F.col("is_example"))


def _with_numeric_features(deals: DataFrame) -> DataFrame:
    progress = F.col("progress")
    log_amount = F.log1p("amount")
    count_cols = (
        "stage_events",
        "owner_events",
        "done_activities",
        "missed_activities",
    )
    features = [
        *[progress**power for power in (1, 2, 3)],
        progress.isNull(),
        log_amount,
        log_amount.isNull(),
        F.col("seconds_unmoved"),
        *[F.log1p(name) for name in count_cols],
    ]
    vector = array_to_vector(
        F.array(*[null_to_zero(feature.cast("double")) for feature in features])
    )
    return VectorSizeHint(inputCol="measures", size=len(features)).transform(
        deals.withColumn("measures", vector)
    )
