"""A warehouse of named tables, organized into layers under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealmart.sources.files import Location
from dealmart.sources.scratch import scratch_folder
from dealmart.sources.tables import Table

LAYERS = ("raw", "staging", "marts", "audit")

_LAYER_BY_PREFIX = {
    "raw": "raw",
    "stg": "staging",
    "audit": "audit",
    "quarantine": "audit",
}


def get_table_layer(name: str) -> str:
    """Return a table's layer based on its name prefix."""
    return _LAYER_BY_PREFIX.get(name.partition("_")[0], "marts")


class Warehouse:
    """The tables under ``root``. Defaults to an empty temporary warehouse scoped to the Spark application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_folder(spark)).rstrip("/")

    def table(
        self, name: str, filed_by: str | None = None, sorted_by: str | None = None
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{get_table_layer(name)}/{name}",
            filed_by,
            sorted_by,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_bucketed(self, name: str) -> DataFrame | None:
        return self.table(name).read_bucketed()

    def store(
        self, name: str, df: DataFrame, sorted_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, sorted_by=sorted_by)
        table.replace(df)
        return table.read()

    def names(self) -> list[str]:
        """List the tables that have a committed version."""
        candidates = [
            name
            for layer in LAYERS
            for name in Location(self.spark, f"{self.root}/{layer}").names()
        ]
        return [name for name in candidates if self.table(name).exists()]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
