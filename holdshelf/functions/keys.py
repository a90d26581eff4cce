"""Convert between record ids and staff-facing display keys such as ``b3000000a``.

An id stores the ASCII code of the record's type letter in its upper 32 bits and the record
number in the lower 32. A display key concatenates the letter, the number and a fixed suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    col,
    concat,
    lit,
    regexp_extract,
    shiftleft,
    shiftright,
    sort_array,
    when,
)

KEY_SUFFIX = "a"

_NUMBER_BITS = 32
_MAX_RECORD_NUMBER = 2**_NUMBER_BITS - 1

# Anchor with \z because $ also matches before a trailing newline.
_TYPED_KEY_PATTERN = rf"\A[a-z]0*([0-9]{{1,10}}){KEY_SUFFIX}?\z"


def record_key(record_id: Column) -> Column:
    """Format an id as its type letter and number, or null if the type is not a lowercase letter."""
    type_code = shiftright(record_id, _NUMBER_BITS)
    number = record_id.bitwiseAND(_MAX_RECORD_NUMBER).cast("string")
    return when(type_code.between(ord("a"), ord("z")), concat(char(type_code), number))


def display_key(record_id: Column) -> Column:
    """Format a record id as a display key."""
    return concat(record_key(record_id), lit(KEY_SUFFIX))


def metadata_key() -> Column:
    """Build a display key from a metadata row's type and number, or null if either is null."""
    return concat("record_type_code", col("record_num").cast("string"), lit(KEY_SUFFIX))


def key_to_id(key: Column) -> Column:
    """Parse a key, with or without its suffix, into a record id. Return null if it is invalid."""
    number = regexp_extract(key, _TYPED_KEY_PATTERN, 1).try_cast("long")
    type_code = F.ascii(key).cast("long")
    return when(
        number <= _MAX_RECORD_NUMBER, shiftleft(type_code, _NUMBER_BITS) + number
    )


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string in ascending order."""
    return array_join(sort_array(ids).cast("array<string>"), ",")
