"""Matches of patterns as arrays of spans, in built-in functions only.

A span has ``start`` and ``end`` in code points and ``byte_start`` and ``byte_end`` in UTF-8, from 0
and with the end exclusive. All work is within a row, and close to linear in the text.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    element_at,
    floor,
    greatest,
    left,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARACTERS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in a number of sweeps that is logarithmic."""

    def sweep(totals: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda own, at: when(at < reach, own).otherwise(
                combine(own, totals[at - reach])
            ),
        )

    def sweeps(elements: Column) -> Column:
        powers = sequence(lit(0), floor(log2(size(elements) + 1)).cast("int"))
        return aggregate(powers, elements, sweep)

    return let(values, sweeps)


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, with their ``value`` and the text around them.

    ``before`` and ``after`` reach no further than the neighbouring matches.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def ends(length: Callable[[Column], Column]) -> Column:
            steps = transform(
                values, lambda value, at: length(gaps[at]) + length(value)
            )
            return prefix_scan(steps, operator.add)

        def span(end: Column, at: Column) -> Column:
            return struct(
                (end["points"] - F.length(values[at])).alias("start"),
                end["points"].alias("end"),
                (end["bytes"] - octet_length(values[at])).alias("byte_start"),
                end["bytes"].alias("byte_end"),
                values[at].alias("value"),
                right(gaps[at], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[at + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        both = zip_with(
            ends(F.length),
            ends(octet_length),
            lambda points, octets: struct(
                points.alias("points"), octets.alias("bytes")
            ),
        )
        return transform(both, span)

    def locate_any(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_any)


def max_preceding_ends(spans: Column, end: str) -> Column:
    """For each of the sorted ``spans``, and once more, the furthest ``end`` of those before it."""
    return prefix_scan(array_prepend(spans[end], 0), greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """``text`` with ``spans``, sorted by start, replaced. Overlapping ones are replaced as one."""

    def splice(data: Column, reach: Column) -> Column:
        def text_from(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        def part(span: Column, at: Column) -> Column:
            gap = text_from(reach[at], span["byte_start"])
            return when(span["byte_start"] >= reach[at], concat(gap, replacement(span)))

        rest = text_from(element_at(reach, -1), F.length(data))
        return concat(array_join(transform(spans, part), ""), rest)

    reaches = max_preceding_ends(spans, "byte_end")
    spliced = let(
        text.cast("binary"), lambda data: let(reaches, lambda to: splice(data, to))
    )
    return when(size(spans) > 0, spliced).otherwise(text)
