"""Registry of the fourteen warehouse models and their dependencies, with lookup by name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from dealmart.models import dimensions, facts, staging
from dealmart.models.deal_log import DealLog
from dealmart.models.rules import BusinessRules
from dealmart.sources.schemas import RAW_TABLES, read_extract
from dealmart.sources.scratch import materialize
from dealmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A build function and its input tables in argument order. Both audit log tables are passed as a ``DealLog``."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


_LOG_TABLES = ("stg_deal_changes", "dim_deal_history")
_TIMESTAMP_PARSING_MODELS = ("stg_deal_changes", "stg_activities", "stg_users")

STAGING = {
    "stg_deal_changes": Model(staging.stg_deal_changes, ("raw_deal_changes",)),
    "stg_activities": Model(staging.stg_activities, ("raw_activity",)),
    "stg_users": Model(staging.stg_users, ("raw_users",)),
    "stg_activity_types": Model(staging.stg_activity_types, ("raw_activity_types",)),
    "stg_stages": Model(staging.stg_stages, ("raw_stages",)),
    "stg_fields": Model(staging.stg_fields, ("raw_fields",)),
}
DIMENSIONS = {
    "dim_deal_history": Model(dimensions.dim_deal_history, ("stg_deal_changes",)),
    "dim_users": Model(dimensions.dim_users, ("stg_users",)),
    "dim_activity_types": Model(dimensions.dim_activity_types, ("stg_activity_types",)),
    "dim_fields": Model(dimensions.dim_fields, ("stg_fields",)),
    "dim_stages": Model(dimensions.dim_stages, ("stg_stages", "stg_fields")),
    "dim_lost_reasons": Model(dimensions.dim_lost_reasons, ("stg_fields",)),
}
FACTS = {
    "fact_activities": Model(
        facts.fact_activities,
        ("stg_activities", "dim_users", "dim_deal_history", "dim_activity_types"),
    ),
    "fact_deals": Model(
        facts.fact_deals,
        (
            "dim_deal_history",
            "dim_fields",
            "dim_users",
            "dim_stages",
            "dim_lost_reasons",
        ),
    ),
}
MODELS = STAGING | DIMENSIONS | FACTS


class Catalog:
    """Look up raw tables and models by name, reading stored tables and building the remaining models from them."""

    def __init__(
        self,
        stored_tables: Collection[str],
        read: Callable[[str], DataFrame],
        rules: BusinessRules = BusinessRules(),
        read_dated: Callable[[str], DataFrame] | None = None,
        read_bucketed: Callable[[str], DataFrame | None] = lambda _: None,
    ):
        self.rules = rules
        self._stored = stored_tables
        self._read = read
        self._read_dated = read_dated or read
        self._read_bucketed = read_bucketed
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], rules: BusinessRules = BusinessRules()
    ) -> Catalog:
        """Create a catalog from existing DataFrames."""
        return cls(tables, tables.__getitem__, rules)

    @classmethod
    def open(cls, spark: SparkSession, directory: str, **rule_overrides) -> Catalog:
        """Open a warehouse with its own ``BusinessRules``, or a directory of ``raw_<table>.parquet`` extracts."""
        warehouse = Warehouse(spark, directory)
        if names := warehouse.names():
            rules = replace(BusinessRules.of(warehouse), **rule_overrides)
            return cls(
                names,
                warehouse.read,
                rules,
                lambda name: warehouse.table(name).read_dated(),
                warehouse.read_bucketed,
            )
        return cls(
            RAW_TABLES,
            partial(read_extract, spark, directory),
            BusinessRules(**rule_overrides),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self.build(name)
                if name in MODELS and name not in self._stored
                else self._read(name)
            )
        return self._frames[name]

    def dated(self, name: str) -> DataFrame:
        """Read a raw table with each row's ``load_date``, raising ``ValueError`` if that column is missing."""
        df = self._read_dated(name)
        if "load_date" not in df.columns:
            raise ValueError(
                f"{name} has no load_date here; this job needs rows that a dated load brought"
            )
        return df

    def under(self, rules: BusinessRules) -> Catalog:
        """Return a catalog over the same stored tables that builds the remaining models with the given rules."""
        return Catalog(
            self._stored, self._read, rules, self._read_dated, self._read_bucketed
        )

    def loaded(self, condition: Column) -> Catalog:
        """Return a catalog that filters the incremental raw tables by ``load_date`` and builds all models from them."""
        return Catalog(
            RAW_TABLES, lambda name: self.dated(name).where(condition), self.rules
        )

    def written(self, name: str) -> DataFrame:
        """Return a table scan for repeated reads, materializing the table first if it is not stored."""
        return self[name] if name in self._stored else materialize(self[name])

    def build(self, name: str, **options) -> DataFrame:
        """Build a model from its inputs, even if it is already stored. ``options`` are passed to its build function."""
        model = MODELS[name]
        if name in _TIMESTAMP_PARSING_MODELS:
            options.setdefault("free_form", self.rules.free_form_times)
        inputs = [
            self._log(table) if table in _LOG_TABLES else self[table]
            for table in model.inputs
        ]
        return model.build(*inputs, **options)

    @cached_property
    def deal_log(self) -> DealLog:
        return self._log("dim_deal_history")

    @cached_property
    def staged_log(self) -> DealLog:
        """The deal log built from the staged changes, even if a history table is stored."""
        return self._log("stg_deal_changes")

    @cached_property
    def custom_log(self) -> DealLog:
        """The deal log including amount and channel events, which are only available in the staged changes."""
        return self._log("stg_deal_changes", custom=True)

    def _log(self, table: str, custom: bool = False) -> DealLog:
        """Load a deal log. The history has the same changes as staging, so it is read if stored but never built."""
        if table == "dim_deal_history" and table in self._stored:
            if (bucketed := self._read_bucketed(table)) is not None:
                return DealLog.from_buckets(bucketed, self.rules.won_stage)
            return DealLog.from_history(self[table], self.rules.won_stage)
        return DealLog.from_changes(
            self["stg_deal_changes"],
            self.rules.won_stage,
            custom,
            self.rules.free_form_times,
        )
