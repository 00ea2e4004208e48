"""Streaming ingestion of delivered CSV files. Each file name is ingested exactly once, even across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealmart.incremental.merging import Batch
from dealmart.plans.deliveries import delivered_files, land_files
from dealmart.sources import lines
from dealmart.sources.warehouse import Warehouse
from dealmart.streaming.runner import start_stream


def watch_deliveries(
    delivery_dir: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest new files matching ``<delivery_dir>/<table>/<name>.csv``. Files must be delivered atomically."""

    def ingest_batch(batch_df: DataFrame, _: Batch) -> None:
        land_files(warehouse, lines.drop_carriage_returns(lines.number_lines(batch_df)))

    text_stream = lines.scan_text(
        warehouse.spark.readStream, delivered_files(delivery_dir)
    )
    return start_stream(
        text_stream,
        warehouse,
        "delivered_files",
        ingest_batch,
        trigger_interval,
        stage=False,
    )


def ingest_lines(
    line_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of ``(file_name, line_no, line)``. Each file must arrive within a single micro-batch."""

    def ingest_batch(batch_df: DataFrame, _: Batch) -> None:
        land_files(warehouse, batch_df.distinct())

    return start_stream(
        line_stream, warehouse, "delivered_lines", ingest_batch, trigger_interval
    )
