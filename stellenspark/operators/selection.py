"""One filter selection of the dashboard as a condition on posting rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellenspark.schema import CONTRACT_ALIASES


@dataclass(frozen=True)
class Selection:
    """Nine optional filters; an empty list, empty text or None means no filter.

    Values compare exactly, and a row without a value never passes a set filter. `contract` is an
    alias ('befristet', 'unbefristet'); any other text keeps nothing.
    """

    portals: Sequence[str] = ()
    states: Sequence[str] = ()
    months: Sequence[str] = ()
    industries: Sequence[str] = ()
    positions: Sequence[str] = ()
    company_sizes: Sequence[str] = ()
    work_time: str | None = None
    experience_required: int | None = None
    contract: str | None = None

    def accepted(self) -> dict[str, Sequence]:
        """The values that each filtered column may have."""
        found = {
            "portal": self.portals,
            "state": self.states,
            "month": self.months,
            "industry": self.industries,
            "job_position": self.positions,
            "company_size": self.company_sizes,
            "work_time": [self.work_time] if self.work_time else (),
            "experience_required": () if self.experience_required is None else [self.experience_required],
        }
        found = {column: values for column, values in found.items() if values}
        if self.contract:
            found["contract_type"] = CONTRACT_ALIASES.get(self.contract, ())
        return found

    def condition(self) -> Column:
        """True for the rows to keep: plain comparisons, which reach the scan and choose partitions."""
        keep = F.lit(True)
        for column, values in self.accepted().items():
            keep = keep & (F.col(column).isin(list(values)) if values else F.lit(False))
        return keep
