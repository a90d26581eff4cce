"""Test column expressions against reference results from plain Python and DuckDB."""

from datetime import datetime, timedelta
from fractions import Fraction

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdshelf.functions.arithmetic import ceil_div, fraction_sort_keys
from holdshelf.functions.dates import calendar_age_days, parse_utc, time_bucket
from holdshelf.functions.keys import display_key, key_to_id
from holdshelf.functions.text import branch_name, single_line, title_name
from tests.support.compare import values

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, column_fn, inputs):
    """Apply ``column_fn`` to a column of inputs and return the results as a list."""
    column = col("value")
    if isinstance(inputs[0], datetime):
        inputs, column = [str(ts) for ts in inputs], column.cast("timestamp_ntz")
    df = spark.createDataFrame(pa.table({"value": inputs}))
    return df.select(column_fn(column)).toArrow()[0].to_pylist()


def assert_function_outputs(spark, column_fn, expected: dict):
    assert evaluate(spark, column_fn, list(expected)) == list(expected.values())


def test_display_keys(spark):
    expected = {
        420909795008: "b3000000a",
        ord("a") << 32: "a0a",
        (123 << 32) - 1: "z4294967295a",
    }
    assert_function_outputs(
        spark,
        display_key,
        expected | dict.fromkeys([None, 5, -1, ord("B") << 32, 123 << 32]),
    )


def test_key_to_id_parses_only_valid_keys(spark):
    valid = ["b3000000a", "b3000000", "b" + "0" * 30 + "3000000a"]
    invalid = [
        "junk",
        "",
        "b",
        "ba",
        "B1a",
        " b1a",
        "b1a\n",
        "b1aa",
        "b٣",
        "b4294967296",
        None,
    ]
    assert_function_outputs(
        spark, key_to_id, dict.fromkeys(valid, 420909795008) | dict.fromkeys(invalid)
    )
    assert_function_outputs(
        spark, key_to_id, {"a0": ord("a") << 32, "b" + "9" * 30: None}
    )


@few_examples
@given(st.lists(st.integers(ord("a") << 32, (ord("z") + 1 << 32) - 1), min_size=30))
def test_display_key_round_trips_to_id(spark, ids):
    assert evaluate(spark, lambda column: key_to_id(display_key(column)), ids) == ids


@pytest.mark.parametrize(
    "day", ["2019-09-01", "2019-03-01", "2020-03-31", "2021-01-15"]
)
def test_calendar_age_matches_duckdb(spark, day):
    midnight = datetime.fromisoformat(day)
    timestamps = [midnight - timedelta(hours=12 * i) for i in range(900)]
    query = "SELECT 360 * year(a) + 30 * month(a) + day(a) FROM (SELECT age($1, unnest($2)) AS a)"
    expected = [
        days
        for (days,) in duckdb.connect()
        .execute(query, [midnight, timestamps])
        .fetchall()
    ]
    as_of = midnight + timedelta(hours=15)
    assert (
        evaluate(spark, lambda column: calendar_age_days(column, as_of), timestamps)
        == expected
    )


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        epoch - timedelta(seconds=600),
        epoch - microsecond,
        epoch,
        epoch + timedelta(seconds=600),
    ]
    buckets = evaluate(spark, lambda column: time_bucket(column, 600), timestamps)
    assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 2]


def test_parses_timestamp_strings_as_utc(spark):
    expected = {
        "2019-03-10 02:30:00.000001": datetime(2019, 3, 10, 2, 30, 0, 1),
        "2019-09-01 08:00:00-04": datetime(2019, 9, 1, 12),
        "2019-09-01 17:30:00.5+05:30": datetime(2019, 9, 1, 12, 0, 0, 500000),
        "2019-09-01": datetime(2019, 9, 1),
        None: None,
    }
    assert_function_outputs(spark, parse_utc, expected)


def test_ceil_div_is_exact_beyond_double_precision(spark):
    assert_function_outputs(
        spark,
        lambda column: ceil_div(column, 3),
        {0: 0, 3: 1, 4: 2, 3 * 2**60 + 1: 2**60 + 1},
    )


def test_fraction_ordering_is_exact_beyond_double_precision(spark):
    fractions = [(10**17 + a, 3 * 10**17 + b) for a in range(5) for b in range(5)]
    fractions += [(7, 2), (0, 9)]
    df = spark.createDataFrame(fractions, "a long, b long")
    sorted_df = df.orderBy(*fraction_sort_keys(col("a"), col("b")), "a")
    assert values(sorted_df, "a", "b") == sorted(
        fractions, key=lambda f: (Fraction(*f), f[0])
    )


def test_text_normalization(spark):
    assert_function_outputs(
        spark,
        title_name,
        {" ÜBER \t\r\n Uns. ": "über uns.", "a\xa0b": "a\xa0b", " \n": None},
    )
    assert_function_outputs(
        spark,
        branch_name,
        {" MAIN ": "main", "\tx": "\tx", " ": "unknown", None: "unknown"},
    )
    assert_function_outputs(spark, single_line, {"a\r\nb": "a  b", "\n": " ", "": None})
