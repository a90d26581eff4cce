"""Helpers for adding computed columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    make_valid_utf8,
    xxhash64,
)

MEGABYTE = 1 << 20


def unique_column_name(df: DataFrame, prefix: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"{prefix}{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name.

    The struct is passed through ``explode`` to prevent the optimizer from recomputing it when
    pushing down a filter on one of its fields.
    """
    temp_col = unique_column_name(df, "_struct")
    struct_df = df.select("*", explode(array(struct)).alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def row_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` and breaks ties with a row content hash.

    The key is cast to the type it will have once stored, so joining on it needs no further cast
    and the next step can reuse the join's partitioning.
    """
    content_hash = xxhash64(F.struct("*").cast("string"))
    return F.struct("doc_id", content_hash).cast("struct<doc_id: long, content: long>")


def valid_utf8_text() -> Column:
    """Return ``text`` with the Unicode replacement character in place of invalid UTF-8 bytes."""
    return make_valid_utf8(col("text").cast("string"))


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column,
    size: int = MEGABYTE,
) -> Column:
    """Apply ``kernel`` to ``inputs`` as Arrow arrays, slicing batches at row boundaries.

    Each slice contains about ``size`` bytes or list elements of the first input, or one larger
    value. This bounds the kernel's memory usage regardless of Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_input = batch.field(0)
            length_func = (
                pc.list_value_length
                if pa.types.is_list(first_input.type)
                else pc.binary_length
            )
            end_offsets = np.cumsum(
                length_func(first_input).fill_null(0).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
            for start, stop in pairwise([0, *split_indices, len(batch)]):
                yield kernel(*batch.slice(start, stop - start).flatten())

    aliased_inputs = [column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    return arrow_udf(process_batches, return_type)(F.struct(*aliased_inputs))
