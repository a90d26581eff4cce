"""A merge-on-read table with upserts by key, whose cost scales with each batch's changes."""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StructField, StructType

from holdshelf.operators.joins import lookup
from holdshelf.operators.ranking import top_n_per_group
from holdshelf.sources import files
from holdshelf.sources.parted import PartitionedTable, prune_partitions
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.sources.workspace import materialize, materialize_with_metrics, release

_LAYERS_FILE = "_layers.json"


class _Layer(NamedTuple):
    name: str
    parts: int
    rows: int


class KeyedTable:
    """An LSM-style table: each batch writes a layer, and reads return the latest row per key.

    Layers are partitioned by the ``located_by`` columns (default: ``keys``), so a batch reads only
    the partitions it needs. Preceding layers are compacted into a new layer as long as they are
    not much larger than it. This keeps the layer count logarithmic, and a small batch never
    rewrites a long history. A batch retried after a restart replaces its first attempt. A table
    without ``keys`` is append-only.
    """

    # Superseded layers are retained for this many batches, as readers may still be using them.
    grace_batches = 16
    # ``replace`` and ``append`` defer compaction until this many layers have accumulated.
    loose_layers = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        located_by: Sequence[str] = (),
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = path
        self._spark = spark
        self._schema = StructType([*fields, StructField("is_removed", BooleanType())])
        self._keys = keys
        self._located_by = located_by or keys
        self._versions = VersionedFolder(spark, f"{path}/rows")
        self._last_use_of_own: dict[str, int] = {}

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        return max(self._versions.committed(), default=-1) + 1

    def _layers_before(self, batch_id: int) -> list[_Layer]:
        if batch_id == 0:
            return []
        manifest = files.read_text(
            self._spark, f"{self._versions.committed()[batch_id - 1]}/{_LAYERS_FILE}"
        )
        return [
            layer for layer in map(_Layer._make, json.loads(manifest)) if layer.rows
        ]

    def _open(self, layer: _Layer) -> PartitionedTable:
        path = f"{self._versions.path}/{layer.name}"
        return PartitionedTable(
            self._spark, self._schema, self._located_by, path, layer.parts
        )

    def _newest(
        self, layers: list[DataFrame], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        indexed_layers = [
            df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)
        ]
        df = reduce(DataFrame.unionByName, indexed_layers)
        if lookup_keys is not None and self._located_by == self._keys:
            # Keys are unique per layer, so there is no skew and the ranking can reuse this shuffle.
            df = df.join(lookup_keys, list(self._keys)).select(
                [f"`{c}`" for c in df.columns]
            )
        elif lookup_keys is not None:
            df = lookup(df, lookup_keys, self._located_by, "left_semi")
        if self._keys and len(layers) > 1:
            df = top_n_per_group(df, self._keys, [desc("_layer")], 1, "_recency")
        return df.drop("_layer", "_recency")

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.read_before(self.next_batch())

    def read_before(
        self, batch_id: int, filter_df: DataFrame | None = None, thinned: bool = False
    ) -> DataFrame:
        """Read the snapshot before ``batch_id``, optionally filtered by partition key.

        If ``filter_df`` is given, only rows that match it on ``located_by`` are returned. Set
        ``thinned`` if it has only a few rows per partition key; a table without ``keys`` then
        skips deduplicating it, which saves a shuffle.
        """
        if not (layers := self._layers_before(batch_id)):
            return (
                self._spark.createDataFrame([], self._schema)
                .limit(0)
                .drop("is_removed")
            )
        lookup_keys = None if filter_df is None else filter_df.select(*self._located_by)
        if lookup_keys is not None and (self._keys or not thinned):
            lookup_keys = lookup_keys.distinct()
        pruned_layers = prune_partitions(
            [self._open(layer) for layer in layers], lookup_keys
        )
        df = self._newest([layer.read() for layer in pruned_layers], lookup_keys)
        return df.filter(~col("is_removed")).drop("is_removed")

    def _layers_under(self, batch_id: int) -> list[_Layer]:
        if batch_id < self.next_batch() - 1:
            raise RuntimeError(
                f"{self.path} is ahead of its stream; was the checkpoint lost?"
            )
        return self._layers_before(batch_id)

    def _marked(self, changes: DataFrame, removed: Column | bool) -> DataFrame:
        columns = [
            col(f"`{field.name}`").cast(field.dataType) for field in self._schema
        ]
        return changes.withColumn("is_removed", lit(removed)).select(columns)

    def _removals(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        deleted = old_df.select(*self._keys).join(new_df, list(self._keys), "left_anti")
        return self._marked(
            deleted.unionByName(new_df.limit(0), allowMissingColumns=True), True
        )

    def update(
        self,
        changes: DataFrame,
        batch_id: int,
        removed: Column | bool = False,
        size: int | None = None,
    ) -> None:
        """Upsert one row per key, or delete it where ``removed`` is true.

        Pass the row count as ``size`` if ``changes`` is already materialized; otherwise it is
        written to a temporary table to be counted.
        """
        layers = self._layers_under(batch_id)
        delta = self._marked(changes, removed)
        temp_tables = []
        if size is None:
            delta, size = materialize_with_metrics(delta, "changes", count("*"))
            temp_tables.append(delta)
        layers_to_merge = [delta]
        while layers and layers[-1].rows <= 2 * size:
            size += layers[-1].rows
            layers_to_merge.insert(0, self._open(layers.pop()).read())
        merged = self._newest(layers_to_merge)
        if not layers:
            merged = merged.filter(~col("is_removed"))

        folder = self._versions.new_version(batch_id)
        new_layer, size = PartitionedTable.write(merged, self._located_by, folder, size)
        self._commit(layers, new_layer, size, batch_id)
        release(*temp_tables)

    def append(self, df: DataFrame, batch_id: int, size: int) -> None:
        """Append ``size`` rows in one pass, compacting only once ``loose_layers`` layers exist."""
        if len(layers := self._layers_under(batch_id)) >= self.loose_layers:
            self.update(df, batch_id, size=size)
            return
        folder = self._versions.new_version(batch_id)
        new_layer, size = PartitionedTable.write(
            self._marked(df, False), self._located_by, folder, size
        )
        self._commit(layers, new_layer, size, batch_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Replace the rows matching the non-null keys of ``old_df`` with ``new_df``, and return it.

        Intended for batches large enough to touch every partition. Rows are written once, without
        repartitioning, and compaction is deferred until ``loose_layers`` layers have accumulated.
        """
        if len(layers := self._layers_under(batch_id)) >= self.loose_layers:
            new_df = materialize(new_df, "new-rows")
            changes = self._marked(new_df, False).unionByName(
                self._removals(old_df, new_df)
            )
            self.update(changes, batch_id, removed=col("is_removed"))
            return new_df
        folder = self._versions.new_version(batch_id)
        new_layer = PartitionedTable(
            self._spark, self._schema, self._located_by, folder, parts=1
        )
        size = new_layer.append(self._marked(new_df, False))
        new_df = new_layer.read().filter(~col("is_removed")).drop("is_removed")
        if layers:
            size += new_layer.append(self._removals(old_df, new_df))
        self._commit(layers, new_layer, size, batch_id)
        return new_df

    def _commit(
        self,
        base_layers: list[_Layer],
        new_layer: PartitionedTable,
        size: int,
        batch_id: int,
    ) -> None:
        layers = [
            *base_layers,
            _Layer(new_layer.path.rpartition("/")[2], new_layer.parts, size),
        ]
        files.write_text(
            self._spark, f"{new_layer.path}/{_LAYERS_FILE}", json.dumps(layers)
        )
        self._versions.commit(new_layer.path)
        self._remove_unused(layers, batch_id)

    def _remove_unused(self, layers: list[_Layer], batch_id: int) -> None:
        """Delete unreferenced layers written by this run once their grace period has expired."""
        self._last_use_of_own[layers[-1].name] = batch_id
        in_use = {layer.name for layer in layers}
        for name, last_used_batch_id in list(self._last_use_of_own.items()):
            if name in in_use:
                self._last_use_of_own[name] = batch_id
            elif last_used_batch_id < batch_id - self.grace_batches:
                files.remove(self._spark, f"{self._versions.path}/{name}")
                del self._last_use_of_own[name]

    def fed_by(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> DataStreamWriter:
        """Return an update-mode writer that calls ``process_batch`` (default: ``update``)."""
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(process_batch or self.update)
        )
