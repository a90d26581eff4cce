"""The as-of timestamp and business rules shared by all reports in a run."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, time, timedelta
from pathlib import Path
from typing import Self


@dataclass(frozen=True)
class HoldsPolicy:
    """Business rules for demand, supply and wait thresholds. Codes are matched exactly."""

    # Reporting timestamp, in UTC. Reports never read the system clock, so runs are reproducible;
    # the CLI sets this to the current time.
    as_of: datetime = datetime(2019, 9, 1, 12)

    # As-of time of day for each date in a history, regardless of when the job starts.
    history_time: time = time(12)

    # Patron types whose holds count as demand.
    active_patron_types: tuple[int, ...] = (
        0,
        1,
        2,
        3,
        5,
        6,
        10,
        11,
        12,
        15,
        22,
        30,
        31,
        32,
        40,
        41,
        196,
    )

    # Status codes of circulating copies, one of which is the on-shelf status.
    circulating_statuses: tuple[str, ...] = (
        "-",
        "!",
        "b",
        "p",
        "(",
        "@",
        ")",
        "_",
        "=",
        "+",
    )
    on_shelf_status: str = "-"

    # An in-transit copy counts as supply for this many days after its record was last updated.
    in_transit_status: str = "t"
    transit_grace_days: int = 60

    # Material types excluded from the ratio reports: magazines and newspapers.
    excluded_materials: tuple[str, ...] = ("s", "n")

    # Location code of the summary line that totals an order's other lines.
    order_total_location: str = "multi"

    # Maximum acceptable holds per copy by material type, with a default for all other types.
    ratio_thresholds: Mapping[str, int] = field(
        default_factory=lambda: {"g": 9, "i": 6, "j": 6, "q": 6}
    )
    default_threshold: int = 3

    # Days until an unfilled hold or open order is overdue, and until an unused card is dormant.
    unfilled_days: int = 90
    overdue_order_days: int = 90
    dormant_days: int = 365

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )
        for threshold in (self.default_threshold, *self.ratio_thresholds.values()):
            if not isinstance(threshold, int) or threshold < 1:
                raise ValueError(
                    f"A ratio threshold must be a whole number from 1: {threshold!r}"
                )

    @classmethod
    def from_toml(cls, path: str | Path) -> Self:
        """Load a policy from a TOML file keyed by field name. Omitted fields use their defaults."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        tuple_fields = {
            name: tuple(value)
            for name, value in settings.items()
            if isinstance(value, list)
        }
        return cls(**settings | tuple_fields)

    def at(self, as_of: datetime) -> Self:
        """Return a copy of this policy with the given ``as_of`` timestamp."""
        return replace(self, as_of=as_of)

    def days_ago(self, days: int) -> datetime:
        """Return the timestamp ``days`` 24-hour periods before ``as_of``."""
        return self.as_of - timedelta(days=days)


DEFAULT_POLICY = HoldsPolicy()
