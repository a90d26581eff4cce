"""Versioned result storage with atomic replacement.

A new version is written alongside the current one and becomes visible once its commit marker
exists. Data is never renamed or overwritten, so commits are also atomic on object stores and
readers never lose their files. The ``CURRENT`` file names the latest committed version for users
and external tools. Old versions are retained until their owner deletes them. Each folder supports
only one writer at a time.
"""

import json
import logging
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StructType

from holdshelf.sources import files

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_committed"
_MANIFEST = "_manifest.json"
_POINTER = "CURRENT"


@dataclass
class Version:
    """One version of a folder: its Parquet tables and metadata (``notes``) for the next run."""

    spark: SparkSession
    path: str
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    subfolders: dict[str, str] = field(default_factory=dict)

    def store(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def store_apart(
        self, df: DataFrame, subfolder: str, tables: Mapping[str, Column]
    ) -> None:
        """Write several tables in one pass, routing each row by the first condition it matches."""
        target = coalesce(
            *[when(condition, name) for name, condition in tables.items()]
        )
        df.withColumn("table", target).write.partitionBy("table").parquet(
            f"{self.path}/{subfolder}"
        )
        for name in tables:
            self.schemas[name] = df.schema.jsonValue()
            self.subfolders[name] = f"{subfolder}/table={name}"
            files.make_folder(self.spark, self.folder_of(name))

    def folder_of(self, name: str) -> str:
        """Return the storage path of the table ``name``."""
        return f"{self.path}/{self.subfolders.get(name, name)}"

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``, preserving its schema even if it is empty."""
        return read_union([self], name)


def read_union(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the table ``name`` from all ``versions`` as a single DataFrame."""
    reader = versions[0].spark.read.schema(
        StructType.fromJson(versions[0].schemas[name])
    )
    return reader.parquet(*[version.folder_of(name) for version in versions])


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose readers see the latest committed version, even if a writer fails."""

    spark: SparkSession
    path: str

    def new_version(self, number: int) -> str:
        """Return a unique path for an attempt at this version. The latest committed one is read."""
        return f"{self.path}/version-{number:06}-{time.time_ns() // 1000:x}{uuid.uuid4().hex[:4]}"

    def commit(self, folder: str) -> None:
        """Commit the version in ``folder`` by writing its marker file."""
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}")
        _log.info("Stored %s", folder)

    def committed(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/version-*/{_COMMIT_MARKER}"
        )
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {int(folder.split("-")[-2]): folder for folder in folders}

    def is_empty(self) -> bool:
        """Return True if no version has been committed yet."""
        return not self.committed()

    def current(self) -> Version:
        """Return the latest committed version."""
        if not (versions := self.committed()):
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        folder = versions[max(versions)]
        manifest = files.read_text(self.spark, f"{folder}/{_MANIFEST}")
        return Version(self.spark, folder, **json.loads(manifest))

    @contextmanager
    def replacement(self) -> Iterator[Version]:
        """Yield an empty staged version, committing it on success and deleting it on error."""
        staged = Version(
            self.spark, self.new_version(max(self.committed(), default=0) + 1)
        )
        try:
            yield staged
            manifest = {
                key: getattr(staged, key) for key in ("schemas", "notes", "subfolders")
            }
            files.write_text(
                self.spark, f"{staged.path}/{_MANIFEST}", json.dumps(manifest)
            )
            self.commit(staged.path)
        except BaseException:
            files.remove(self.spark, staged.path)
            raise
        version_name = staged.path.rpartition("/")[2]
        files.write_text(
            self.spark, f"{self.path}/{_POINTER}", f"{version_name}\n", rewrite=True
        )
