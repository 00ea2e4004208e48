"""Load and build jobs exposed as queries over the extracts in ``folder``; each returns a summary of what it wrote.

They write to ``warehouse_dir``, or to a new warehouse in scratch space if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.concurrency import map_concurrently
from dealmart.models.catalog import MODELS, Catalog
from dealmart.models.rules import BusinessRules
from dealmart.operators.reshape import create_literal_df
from dealmart.sources.schemas import RAW_TABLES, read_export_lines
from dealmart.sources.warehouse import Warehouse
from dealmart.streaming import changes

_STAGING_TIME_COLUMNS = {
    "stg_users": "modified_at",
    "stg_activities": "activity_timestamp",
    "stg_deal_changes": "change_time",
}
