"""Streaming file sources that read source tables from Parquet files in an inbox folder."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdshelf.sources import files
from holdshelf.sources.workspace import new_temp_path

_BATCH_BYTES = 8 * 2**30


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Stream the files under ``path`` recursively, in batches of at most ``max_batch_bytes``."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


def process_available(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    build_writer: Callable[..., DataStreamWriter],
    tables: Mapping[str, DataFrame],
    num_chunks: int = 3,
) -> None:
    """Replay static tables through a streaming job in chunks, restarting it for each chunk.

    ``build_writer`` is called with one stream per entry of ``tables``. Rows are assigned to chunks
    by hash rather than by event time, so most rows arrive late.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = new_temp_path(spark, "replay")
    streams = {}
    for name, df in tables.items():
        chunked = df.withColumn("delivery", pmod(xxhash64("*"), lit(num_chunks)))
        chunked.write.partitionBy("delivery").parquet(f"{folder}/pending/{name}")
        files.make_folder(spark, f"{folder}/inbox/{name}")
        streams[name] = read_feed(spark, f"{folder}/inbox/{name}", df.schema)

    writer = build_writer(**streams)
    for chunk_id in range(num_chunks):
        for name in tables:
            for path in files.glob_paths(
                spark, f"{folder}/pending/{name}/delivery={chunk_id}"
            ):
                files.move(spark, path, f"{folder}/inbox/{name}/{chunk_id}")
        process_available(writer)
