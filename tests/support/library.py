"""Test data builder for creating small source tables row by row."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdshelf import DEFAULT_POLICY
from holdshelf.sources.schemas import ALL_SCHEMAS

NOW = DEFAULT_POLICY.as_of
LONG_AGO = datetime(2015, 1, 1)


def ago(**duration: float) -> datetime:
    """Return the as-of time minus the given duration."""
    return NOW - timedelta(**duration)


def display_key_of(record_id: int) -> str:
    """Convert a record ID to its display key."""
    type_code, record_num = divmod(record_id, 2**32)
    return f"{chr(type_code)}{record_num}a"


class Library:
    """In-memory source table builder. By default, added records are valid and count in reports."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {name: [] for name in ALL_SCHEMAS}
        self._numbers = count(1000)

    def add(self, table: str, *values, **columns) -> None:
        """Add a row from values in schema order and named columns; omitted columns are null."""
        positional_columns = dict(zip(ALL_SCHEMAS[table].names, values, strict=False))
        self.rows[table].append(positional_columns | columns)

    def record(
        self, record_type: str, updated=LONG_AGO, created=LONG_AGO, deleted=None
    ) -> int:
        """Add a metadata row and return its ID."""
        record_num = next(self._numbers)
        record_id = ord(record_type) * 2**32 + record_num
        self.add(
            "record_metadata",
            record_id,
            record_type,
            record_num,
            updated,
            created,
            deleted,
        )
        return record_id

    def title(self, material="a", catalogued=LONG_AGO, copies=0, holds=0) -> int:
        title_id = self.record("b")
        self.add("bib_record", title_id, material, catalogued)
        for _ in range(copies):
            self.copy(title_id)
        self.holds(title_id, holds)
        return title_id

    def volume(self, *title_ids, holds=0) -> int:
        volume_id = self.record("j")
        for title_id in title_ids:
            self.add("bib_record_volume_record_link", title_id, volume_id)
        self.holds(volume_id, holds)
        return volume_id

    def copy(
        self, *title_ids, volume=None, status="-", suppressed=False, at="main", **dates
    ) -> int:
        copy_id = self.record("i", **dates)
        self.add("item_record", copy_id, suppressed, status, at)
        for title_id in title_ids:
            self.add("bib_record_item_record_link", title_id, copy_id)
        if volume:
            self.add("volume_record_item_record_link", volume, copy_id)
        return copy_id

    def patron(self, patron_type=0, home="main", **columns) -> int:
        patron_id = self.record("p")
        self.add("patron_record", patron_id, patron_type, home, **columns)
        return patron_id

    def order(self, title_id, *lines: tuple[int | None, str | None]) -> int:
        """Add an order with (copies, location) lines and return its ID."""
        order_id = self.record("o")
        self.add("bib_record_order_record_link", title_id, order_id)
        for line in lines:
            self.add("order_record_cmf", order_id, *line)
        return order_id

    def receive(self, order_id, on=LONG_AGO) -> None:
        self.add("order_record_received", next(self._numbers), order_id, on)

    def hold(self, target_id, placed=NOW, **columns) -> int:
        """Add a hold and return its ID, creating a patron unless ``patron_record_id`` is given."""
        hold_id = next(self._numbers)
        patron_id = None if "patron_record_id" in columns else self.patron()
        flags = (False, False, False)
        self.add(
            "hold_request",
            hold_id,
            target_id,
            patron_id,
            *flags,
            placed,
            0,
            "main",
            **columns,
        )
        return columns.get("id", hold_id)

    def holds(self, target_id, num_holds: int, **columns) -> list[int]:
        return [self.hold(target_id, **columns) for _ in range(num_holds)]

    def lend(self, copy_id, due, patron_id=None) -> None:
        self.add("checkout", copy_id, patron_id, due_date_gmt=due)

    def export_again(self, *removed_ids: int) -> dict[int, dict]:
        """Copy holds to the later snapshot, omitting ``removed_ids``; return every hold's copy by ID."""
        holds_by_id = {hold["id"]: dict(hold) for hold in self.rows["hold_request"]}
        self.rows["hold_request_later"] = [
            holds_by_id[hold_id]
            for hold_id in holds_by_id
            if hold_id not in removed_ids
        ]
        return holds_by_id

    def close(self, hold_id, outcome, days_later) -> None:
        closed_at = datetime(NOW.year, NOW.month, NOW.day) + timedelta(days_later)
        self.add("hold_closure", next(self._numbers), hold_id, outcome, closed_at)

    def write(self, output_dir: Path) -> str:
        """Write all tables as Parquet files and return the directory path."""
        for name, rows in self.rows.items():
            table = pa.Table.from_pylist(rows, to_arrow_schema(ALL_SCHEMAS[name]))
            pq.write_table(table, output_dir / f"{name}.parquet")
        return str(output_dir)
