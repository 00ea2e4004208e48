"""Data skew detection: identify keys with too many rows for a single task."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.operators.sizing import estimate_size_bytes
from dealmart.session import get_hot_key_min_rows, get_sort_max_rows
from dealmart.sources.scratch import materialize

# Expected number of sampled rows for a key at the minimum hot key size.
_SAMPLED_ROWS_AT_THRESHOLD = 512
# Slices are smaller than an average shuffle partition, so two in the same partition do not cause skew.
_SLICES_PER_PARTITION = 4
# Even with very few cores, a key is split once it exceeds this fraction of all rows or this row count.
_MAX_UNSPLIT_SHARE = 1 / 8
_MAX_UNSPLIT_ROWS = 10_000_000

logger = logging.getLogger(__name__)


class HotKeys:
    """The values of ``keys`` in the given DataFrames that would cause straggler tasks.

    A hot key is larger than an average shuffle partition, so there are fewer hot keys than partitions.
    It also exceeds one core's share of the rows. Hot keys are detected lazily from a sample of the key
    columns. Operators use them only to choose a partitioning, so sampling errors affect performance
    but never results.
    """

    def __init__(self, keys: Sequence[str], *dfs: DataFrame):
        self._key_rows = reduce(DataFrame.union, [df.select(*keys) for df in dfs])
        self.flag = f"is_hot_{'_'.join(keys)}"

    @property
    def found(self) -> bool:
        return bool(self._loads)

    @property
    def slices(self) -> int:
        """The number of slices to split the combined rows of all hot keys into."""
        return math.ceil(_SLICES_PER_PARTITION * sum(self._loads.values()))

    @property
    def sort_tasks(self) -> int | None:
        """The number of tasks needed to sort all rows in memory, or ``None`` if one per core is enough."""
        spark = self._key_rows.sparkSession
        num_tasks = math.ceil(self._sizes.get(None, 0) / get_sort_max_rows(spark))
        return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None

    def is_hot(self) -> Column:
        """Return a hot key predicate for any DataFrame with the key columns. A null key can be hot too."""
        return self._fingerprint().isin(list(self._loads))

    def set_apart(self, df: DataFrame, also_by: Column) -> DataFrame:
        """If there are hot keys, materialize an expensive DataFrame into separate files by ``flag`` and ``also_by``.

        A timeline then reads only the files it needs in each pass, and drops the flag column.
        """
        if not self.found:
            return df
        flags = {self.flag: self.is_hot(), "set_apart": also_by}
        return materialize(df.withColumns(flags), apart=list(flags)).drop("set_apart")

    def _fingerprint(self) -> Column:
        return F.xxhash64(
            *[
                F.col(field.name).try_cast(field.dataType)
                for field in self._key_rows.schema
            ]
        )

    @cached_property
    def _partitions(self) -> int:
        spark = self._key_rows.sparkSession
        return max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )

    @cached_property
    def _sizes(self) -> dict[int | None, float]:
        """Estimated row counts of the largest keys by key hash, with the total for all keys under ``None``."""
        min_rows = get_hot_key_min_rows(self._key_rows.sparkSession)
        # Skip the sampling job if the key data is under one byte per row of the smallest possible hot key.
        if estimate_size_bytes(self._key_rows) < min_rows:
            return {}
        sample_fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / min_rows)
        top_key_counts = (
            self._key_rows.sample(sample_fraction, seed=0)
            .select(self._fingerprint().alias("key"))
            .rollup("key")
            .count()
            .where(F.col("count") >= min_rows * sample_fraction)
            .orderBy(F.desc("count"))
            .take(self._partitions + 1)
        )
        return {key_hash: count / sample_fraction for key_hash, count in top_key_counts}

    @cached_property
    def _loads(self) -> dict[int, float]:
        """Each hot key's row count as a multiple of the target rows per task, by key hash."""
        spark = self._key_rows.sparkSession
        min_rows = get_hot_key_min_rows(spark)
        num_cores = spark.sparkContext.defaultParallelism
        row_counts = dict(self._sizes)
        total_rows = row_counts.pop(None, 0)
        rows_per_task = max(min_rows, total_rows / self._partitions)
        threshold = max(
            rows_per_task,
            min(
                total_rows / num_cores,
                total_rows * _MAX_UNSPLIT_SHARE,
                _MAX_UNSPLIT_ROWS,
            ),
        )
        load_factors = {
            key_hash: count / rows_per_task
            for key_hash, count in row_counts.items()
            if count > threshold
        }
        if load_factors:
            logger.info(
                "splitting %d hot values of %s",
                len(load_factors),
                ", ".join(self._key_rows.columns),
            )
        return load_factors
