"""Incremental table updates exposed as queries over the raw Parquet extracts in ``folder``.

The extracts are split into batches by ``load_date``: batch 1 precedes the first of the ``cutoffs``, and
each cutoff starts a new batch. Batches not yet committed to ``warehouse_dir`` are staged and merged in
order, and the resulting table is returned. If ``warehouse_dir`` is omitted, it is stored in scratch space.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealmart.concurrency import map_concurrently, run_concurrently
from dealmart.incremental.merging import Batch
from dealmart.models.catalog import Catalog
from dealmart.models.deal_log import DealLog
from dealmart.models.rules import BusinessRules
from dealmart.operators.reshape import create_literal_df
from dealmart.sources.schemas import build_load_date_filters
from dealmart.sources.scratch import materialize, scratch_scope
from dealmart.sources.tables import Table
from dealmart.sources.warehouse import Warehouse

CUTOFFS = (date(2024, 12, 1), date(2024, 12, 16))
PROFILE_CUTOFFS = (date(2024, 1, 1), date(2024, 7, 1))


@dataclass(frozen=True)
class _StagedBatch:
    """The raw rows of one batch. Staged results are materialized because a merge reads them several times."""

    rows: Catalog
    batch: Batch

    def users(self) -> DataFrame:
        return self.rows.written("stg_users")

    def activities(self) -> DataFrame:
        return self.rows.written("stg_activities")

    def changes(self) -> DealLog:
        return DealLog.from_history(materialize(self.rows.deal_log.events))


def _merge_loads(
    warehouse: Warehouse,
    table_names: Sequence[str],
    raw: Catalog,
    cutoffs: Sequence[date],
    merge_batch: Callable[[_StagedBatch], object],
) -> DataFrame:
    """Merge each batch that is missing from any of the given tables, then return the first table."""
    rules = BusinessRules.of(warehouse, default=raw.rules)
    rules.store(warehouse)
    for batch_number, load_date_filter in enumerate(
        build_load_date_filters(cutoffs), 1
    ):
        if not all(
            Batch(batch_number).is_in(warehouse.table(name)) for name in table_names
        ):
            with scratch_scope():
                merge_batch(
                    _StagedBatch(
                        raw.under(rules).loaded(load_date_filter), Batch(batch_number)
                    )
                )
    return warehouse.read(table_names[0])
