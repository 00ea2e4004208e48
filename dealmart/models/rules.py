"""Business rules for interpreting warehouse data, persisted at build time and used by all subsequent jobs."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from dealmart.models.deal_log import WON_STAGE, DealLog
from dealmart.sources.tables import Table, TableVersion
from dealmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BusinessRules:
    """Settings for the won stage id and for free-form parsing of timestamps that match no fixed format."""

    won_stage: int = WON_STAGE
    free_form_times: bool = False

    @classmethod
    def of(
        cls, warehouse: Warehouse, default: BusinessRules | None = None
    ) -> BusinessRules:
        """Load the stored rules, falling back to the default if the warehouse has not been built."""
        return replace(default or cls(), **_get_rules_table(warehouse).version().marks)

    def store(self, warehouse: Warehouse) -> None:
        current_version = _get_rules_table(warehouse).version()
        if current_version.marks != asdict(self):
            _get_rules_table(warehouse).publish(
                TableVersion(current_version.number + 1, marks=asdict(self))
            )


def build_deal_log(warehouse: Warehouse, log: DealLog) -> DealLog:
    """Return a copy of ``log`` that uses the warehouse's stored ``won_stage``, if any."""
    return replace(
        log,
        won_stage=BusinessRules.of(warehouse, BusinessRules(log.won_stage)).won_stage,
    )


def _get_rules_table(warehouse: Warehouse) -> Table:
    return Table(warehouse.spark, f"{warehouse.root}/rules")
