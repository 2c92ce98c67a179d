"""Row-level measures derived from a shipment's dates and service type."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landfall.milestones import MILESTONES


class Measure(NamedTuple):
    """A SQL expression over a shipment row, and the columns it reads."""

    sql: str
    inputs: tuple[str, ...]


def _days_between(start: str, end: str) -> Measure:
    return Measure(f"datediff({end}, {start})", (start, end))


def _days_early(actual: str, planned: str) -> Measure:
    return Measure(
        f"if({actual} > {planned}, 0, datediff({planned}, {actual}))", (actual, planned)
    )


def _received_after(deadline: str) -> Measure:
    return Measure(
        f"if(actual_receipt <= {deadline}, 0, 1)", ("actual_receipt", deadline)
    )


MEASURES = {
    # Labels: days from each milestone's anchor to unload.
    **{m.label: _days_between(m.anchor, "unload") for m in MILESTONES},
    # Legs: expected time to the port, dwell at the port of origin, days at sea, dwell at the port of discharge.
    "etp": _days_between("book_date", "expected_receipt"),
    "poo": _days_between("actual_receipt", "atd"),
    "route": _days_between("atd", "ata"),
    "pod": _days_between("ata", "unload"),
    "to_receipt": _days_between("book_date", "actual_receipt"),
    "total": _days_between("book_date", "unload"),
    # Days the vessel departed or arrived ahead of schedule; 0 if it was late, null if either date is missing.
    "po_miss": _days_early("atd", "etd"),
    "pd_miss": _days_early("ata", "eta"),
    # Flags are never null. With missing inputs, the late-receipt flags default to 1 and the others to 0.
    "poo_late": _received_after("expected_receipt"),
    "poo_latest": _received_after("latest_receipt"),
    "late_departure": Measure("if(atd > etd, 1, 0)", ("atd", "etd")),
    "is_cfs": Measure("if(origin_service = 'CFS', 1, 0)", ("origin_service",)),
    **{
        f"q{quarter}": Measure(f"if(quarter(etd) = {quarter}, 1, 0)", ("etd",))
        for quarter in (1, 2, 3)
    },
}


def measure(name: str) -> Column:
    """Return the column expression for one of :data:`MEASURES`."""
    return expr(MEASURES[name].sql)


def measure_columns(*names: str) -> dict[str, Column]:
    """Return the named measures as a mapping for ``withColumns``."""
    return {name: measure(name) for name in names}


def required_columns(names: Iterable[str]) -> list[str]:
    """Return the distinct columns needed to produce ``names``: a measure's inputs, or the column itself."""
    dependencies = (
        MEASURES[name].inputs if name in MEASURES else (name,) for name in names
    )
    return list(dict.fromkeys(column for columns in dependencies for column in columns))
