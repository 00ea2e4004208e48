"""Range predicates built from a batch's keys, for data skipping with Parquet statistics.

Spark cannot push a join down to a scan, but it can push down range predicates. In files sorted by the key, the scan
skips all row groups and pages outside the ranges. IDs increase monotonically and old deals are rarely updated, so most
of the data is skipped.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.operators.joins import prefilter_by_join_key

_BINS_PER_DOUBLING = 16


def build_key_range_filter(df: DataFrame, key: str, most: int = 32) -> Column:
    """Build a predicate matching every value of the integer ``key`` in ``df``, including null, and few others.

    ``most`` caps the number of ranges, which are split at the largest gaps between values.
    """
    bin_bounds = _collect_bin_bounds(df, key)
    predicates = [f"{key} IS NULL"] if (None, None) in bin_bounds else []
    if ranges := sorted(bin_bounds - {(None, None)}):
        split_indices = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )[: most - 1]
        for start, end in pairwise([0, *sorted(split_indices), len(ranges)]):
            predicates.append(
                f"{key} >= {ranges[start][0]}L AND {key} <= {ranges[end - 1][1]}L"
            )
    return F.expr(" OR ".join(predicates) or "false")


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to the batch's keys with range pushdown and a semi join. A few false positives may remain."""
    return prefilter_by_join_key(
        stored_df.where(build_key_range_filter(batch_df, key)), batch_df, key
    )


def _collect_bin_bounds(
    df: DataFrame, key: str
) -> set[tuple[int, int] | tuple[None, None]]:
    """Collect the min and max key of each log-scale bin around the median. There are at most about 2,000 bins."""
    median = df.agg(F.percentile_approx(key, 0.5, 100)).first()[0] or 0
    distance = F.col(key).cast("double") - float(median)
    bin_index = F.round(
        F.signum(distance) * F.log2(F.abs(distance) + 1) * _BINS_PER_DOUBLING
    )
    return {
        (low, high)
        for _, low, high in df.groupBy(bin_index).agg(F.min(key), F.max(key)).collect()
    }
