"""Date-partitioned snapshots of the holds table, exported in resumable batches."""

import hashlib
import json
import logging
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import xor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, coalesce, col, isnull, lit, xxhash64

from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources import files
from holdshelf.sources.schemas import SCHEMAS, SourceError
from holdshelf.sources.tables import CATALOG_PREFIX, Source, SourceTables
from holdshelf.sources.workspace import new_temp_path

_log = logging.getLogger(__name__)

# Minimum batch count and maximum rows per batch, used to derive the default batch size.
_FEWEST_BATCHES, _LARGEST_BATCH = 3, 1_000_000_000
_PLAN = "_plan.json"
_BATCH_MARKER = "_committed"
_COMPLETE = "_complete"
_SPOILT = "_spoilt"


class _BatchRange(NamedTuple):
    """The inclusive source file range and hold ID range that define a batch."""

    first_file: str
    last_file: str
    first_id: int
    last_id: int
    rows: int


def _source_file_column(holds_df: DataFrame) -> Column:
    """Return the file path column for file pruning, or an empty string for non-file sources."""
    try:
        return holds_df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return lit("")


def _fingerprint_files(df: DataFrame) -> str:
    """Hash the paths, modification times and sizes of a table's input files."""
    paths = sorted(map(unquote, df.inputFiles()))
    signatures = [
        (path, files.get_file_signature(df.sparkSession, path)) for path in paths
    ]
    return hashlib.sha256(repr(signatures).encode()).hexdigest()


def _count_and_checksum(holds_df: DataFrame) -> Column:
    """Build an aggregate of the row count and a checksum over values and null positions."""
    columns = [col(f"`{name}`") for name in holds_df.columns]
    checksum = bit_xor(xxhash64(*columns, *map(isnull, columns)))
    return array(F.count("*"), coalesce(checksum, lit(0))).alias("content")


def _combine_checksums(stats: list[list[int]]) -> list[int]:
    return [
        sum(count for count, _ in stats),
        reduce(xor, (checksum for _, checksum in stats), 0),
    ]


def _plan_batches(
    source_files: list[_BatchRange], batch_size: int
) -> Iterator[_BatchRange]:
    """Group small files and split large ones evenly by ID, up to about ``batch_size`` rows each."""
    group = None
    for file in source_files:
        if group and group.rows + file.rows > batch_size:
            yield group
            group = None
        if file.rows > batch_size:
            num_splits, id_span = (
                math.ceil(file.rows / batch_size),
                file.last_id + 1 - file.first_id,
            )
            starts = [
                file.first_id + id_span * batch_size * i // file.rows
                for i in range(num_splits)
            ]
            for start, end in pairwise([*starts, file.last_id + 1]):
                yield file._replace(first_id=start, last_id=end - 1, rows=batch_size)
        elif group:
            id_range = min(group.first_id, file.first_id), max(
                group.last_id, file.last_id
            )
            group = _BatchRange(
                group.first_file, file.last_file, *id_range, group.rows + file.rows
            )
        else:
            group = file
    if group:
        yield group


@dataclass(frozen=True)
class SnapshotStore:
    """A snapshot directory, partitioned as ``snapshot_date=<date>/export=<name>/batch=<name>``.

    Each export records its batch plan and a source checksum. A batch is committed once its marker
    file exists, and the export is complete once the combined batch checksums match the source.
    Reads use each date's latest complete export, falling back to the committed batches of its
    latest export if none is complete.
    """

    spark: SparkSession
    path: str

    def _exports(self, day: date | str, filename: str) -> list[str]:
        paths = files.glob_paths(
            self.spark, f"{self.path}/snapshot_date={day}/export=*/{filename}"
        )
        return [path.rpartition("/")[0] for path in paths]

    def _committed(self, export_dir: str) -> dict[int, tuple[str, list[int]]]:
        """Map each committed batch number to its directory and ``[row count, checksum]``."""
        batches = {}
        for marker in files.glob_paths(
            self.spark, f"{export_dir}/batch=*/{_BATCH_MARKER}_*"
        ):
            batch_dir, _, suffix = marker.rpartition(f"/{_BATCH_MARKER}_")
            batch_num, *stats = map(int, suffix.split("_"))
            batches[batch_num] = batch_dir, stats
        return batches

    def _resume_or_start(
        self,
        holds_df: DataFrame,
        day: date,
        batch_size: int | None,
        fingerprint: str | None,
    ) -> tuple[str, dict]:
        """Return an export directory and plan, reusing the day's latest if its source matches."""
        export_dirs = self._exports(day, _PLAN)
        last_plan = {}
        if export_dirs and not files.glob_paths(
            self.spark, f"{export_dirs[-1]}/{_SPOILT}"
        ):
            last_plan = json.loads(
                files.read_text(self.spark, f"{export_dirs[-1]}/{_PLAN}") or "{}"
            )
        if fingerprint and last_plan.get("stamp") == fingerprint:
            return export_dirs[-1], last_plan
        stats_df = holds_df.groupBy(_source_file_column(holds_df)).agg(
            F.min("id"), F.max("id"), _count_and_checksum(holds_df)
        )
        if (file_stats := sorted(map(list, stats_df.collect()))) == last_plan.get(
            "source"
        ):
            return export_dirs[-1], last_plan

        totals = _combine_checksums([stats for *_, stats in file_stats])
        rows_per_batch = batch_size or min(
            math.ceil(totals[0] / _FEWEST_BATCHES), _LARGEST_BATCH
        )
        file_ranges = [
            _BatchRange(file, file, low, high, count)
            for file, low, high, (count, _) in file_stats
        ]
        batches = list(_plan_batches(file_ranges, rows_per_batch))
        plan = {
            "stamp": fingerprint,
            "source": file_stats,
            "content": totals,
            "batches": batches,
        }
        export_num = (
            int(export_dirs[-1].rpartition("=")[2].partition("-")[0]) + 1
            if export_dirs
            else 1
        )
        export_dir = f"{self.path}/snapshot_date={day}/export={export_num:06}-{uuid.uuid4().hex[:8]}"
        files.write_text(self.spark, f"{export_dir}/{_PLAN}", json.dumps(plan))
        return export_dir, plan

    def _copy(
        self, holds_df: DataFrame, export_dir: str, batch_num: int, batch: _BatchRange
    ) -> None:
        batch_dir = f"{export_dir}/batch={batch_num:06}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        pruned_df = holds_df.filter(
            _source_file_column(holds_df).between(batch.first_file, batch.last_file)
        )
        batch_df = pruned_df.filter(col("id").between(batch.first_id, batch.last_id))
        batch_df.observe(observation, _count_and_checksum(holds_df)).write.parquet(
            batch_dir
        )
        count, checksum = observation.get["content"]
        files.write_text(
            self.spark, f"{batch_dir}/{_BATCH_MARKER}_{batch_num}_{count}_{checksum}"
        )
        _log.info("Exported %d holds to %s", count, batch_dir)

    def export(
        self,
        holds_df: DataFrame,
        day: date,
        batch_size: int | None = None,
        max_batches: int | None = None,
        fingerprint: str | None = None,
    ) -> bool:
        """Export ``holds_df`` as the full snapshot for ``day`` and return whether it is complete.

        If the source is unchanged, the latest export resumes from its saved plan, or is left as is
        if complete. Otherwise a new export starts. ``max_batches`` limits the batches written by
        this call, for example to fit a maintenance window. Raises ``SourceError`` if the source
        changes during the copy.

        Change detection requires a scan unless ``fingerprint`` matches the saved one. The
        fingerprint can be any string that changes whenever the data does.
        """
        if batch_size is not None and batch_size < 1:
            raise ValueError(f"The batch size must be at least 1: {batch_size}")
        export_dir, plan = self._resume_or_start(holds_df, day, batch_size, fingerprint)
        pending = sorted(
            set(range(len(plan["batches"]))) - self._committed(export_dir).keys()
        )
        for batch_num in pending[:max_batches]:
            self._copy(
                holds_df,
                export_dir,
                batch_num,
                _BatchRange(*plan["batches"][batch_num]),
            )
        if pending[:max_batches] != pending:
            return False
        copied_totals = _combine_checksums(
            [stats for _, stats in self._committed(export_dir).values()]
        )
        if copied_totals != plan["content"]:
            files.write_text(self.spark, f"{export_dir}/{_SPOILT}")
            raise SourceError(
                f"The holds changed during the export of {day}; export them again"
            )
        files.write_text(self.spark, f"{export_dir}/{_COMPLETE}", rewrite=True)
        return True

    def _read(self, export_dirs: list[str]) -> DataFrame:
        if batch_dirs := [
            path
            for export_dir in export_dirs
            for path, _ in self._committed(export_dir).values()
        ]:
            df = self.spark.read.option("basePath", self.path).parquet(*batch_dirs)
        else:
            empty_df = self.spark.createDataFrame([], SCHEMAS["hold_request"])
            df = empty_df.withColumn("snapshot_date", lit(None))
        columns = [
            f"`{name}`" for name in df.drop("snapshot_date", "export", "batch").columns
        ]
        return df.select(col("snapshot_date").cast("date"), *columns)

    def read(self) -> DataFrame:
        """Read the committed holds for all dates, with ``snapshot_date`` as the first column."""
        export_dirs = self._exports("*", _PLAN) + self._exports("*", _COMPLETE)
        return self._read(
            list({path.rpartition("/")[0]: path for path in export_dirs}.values())
        )

    def read_complete(self, day: date) -> DataFrame:
        """Read the holds from the latest complete export for ``day``."""
        if not (export_dirs := self._exports(day, _COMPLETE)):
            raise SourceError(f"{self.path} has no complete export of {day}")
        return self._read(export_dirs[-1:]).drop("snapshot_date")


def export_holds_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    day: date | None = None,
    batch_size: int | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export all holds for ``day`` (default: the policy's as-of date) and return all snapshots.

    The export runs in three passes, each resuming from the store's saved state. The first commits
    a single batch to fail fast on an unusable target. The second copies the remaining batches.
    The third verifies that the source is unchanged and re-exports it otherwise.
    """
    store = SnapshotStore(spark, target or new_temp_path(spark, "snapshots"))
    is_file_source = isinstance(source, str) and not source.startswith(CATALOG_PREFIX)
    for max_batches in (1, None, None):
        holds_df = SourceTables.of(spark, source).holds
        fingerprint = _fingerprint_files(holds_df) if is_file_source else None
        store.export(
            holds_df, day or policy.as_of.date(), batch_size, max_batches, fingerprint
        )
    return store.read()
