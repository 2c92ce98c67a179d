"""The four shipment milestones at which the unload date is forecast."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

LANE_COLUMNS = ("carrier", "origin_port", "dest_port")
HAS_LANE = " AND ".join(f"{column} IS NOT NULL" for column in LANE_COLUMNS)


@dataclass(frozen=True)
class Milestone:
    """The columns and model configuration for one milestone.

    Attributes:
        name: The identifier used in requests and model runs.
        anchor: The date column that days are counted from.
        label: The column holding days from the anchor to unload.
        bounds: Exclusive lower and upper bounds of a valid label.
        season_date: The date column whose quarter selects the seasonal index.
        sailing_date: The best known departure date; its weekday selects the schedule.
        depth: Maximum tree depth of the milestone's random forest.
        features: Feature columns, in order.
    """

    name: str
    anchor: str
    label: str
    bounds: tuple[int, int]
    season_date: str
    sailing_date: str
    depth: int
    features: tuple[str, ...]


_DWELL_FEATURES = ("pod_mean", "pod_std", "poo_mean", "poo_std")

BOOKED = Milestone(
    name="booked",
    anchor="expected_receipt",
    label="y_book",
    bounds=(20, 100),
    season_date="expected_receipt",
    sailing_date="etd",
    depth=10,
    features=(*_DWELL_FEATURES, "route_mean", "is_cfs", "holiday", "quarter_z", "etp"),
)
RECEIVED = Milestone(
    name="received",
    anchor="actual_receipt",
    label="y_receive",
    bounds=(20, 70),
    season_date="etd",
    sailing_date="etd",
    depth=7,
    features=(
        *_DWELL_FEATURES,
        "poo_late",
        "poo_latest",
        "quarter_z",
        "schedule",
        "is_cfs",
        "holiday",
    ),
)
GATE_IN = Milestone(
    name="gate_in",
    anchor="gate_in",
    label="y_gate",
    bounds=(10, 100),
    season_date="etd",
    sailing_date="etd",
    depth=9,
    features=(*_DWELL_FEATURES, "quarter_z", "schedule", "is_cfs", "holiday"),
)
DEPART = Milestone(
    name="depart",
    anchor="atd",
    label="y_depart",
    bounds=(10, 40),
    season_date="etd",
    sailing_date="atd",
    depth=5,
    features=(
        "quarter_z",
        "pod_mean",
        "pod_std",
        "mean_all_departed",
        "cap",
        "late_departure",
        "schedule",
    ),
)

MILESTONES = (BOOKED, RECEIVED, GATE_IN, DEPART)
LABEL_COLUMNS = tuple(m.label for m in MILESTONES)
ANCHOR_COLUMNS = tuple(m.anchor for m in MILESTONES)


def get_milestone(name: str) -> Milestone:
    """Look up a milestone by name, raising ``ValueError`` if it is unknown."""
    for milestone in MILESTONES:
        if milestone.name == name:
            return milestone
    raise ValueError(
        f"Unknown milestone {name!r}; choose from {', '.join(m.name for m in MILESTONES)}"
    )


def select_milestones(name: str | None) -> tuple[Milestone, ...]:
    """Return only the named milestone, or all four if ``name`` is None."""
    return MILESTONES if name is None else (get_milestone(name),)


def milestone_case_sql(
    expr_fn: Callable[[Milestone], object], milestones: Iterable[Milestone] = MILESTONES
) -> str:
    """Build a SQL CASE expression that evaluates ``expr_fn(m)`` for each row's ``milestone``, or null if unmatched."""
    branches = " ".join(f"WHEN '{m.name}' THEN {expr_fn(m)}" for m in milestones)
    return f"CASE milestone {branches} END"
