"""Array and regex column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates expressions referenced inside lambdas.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def split_characters(text: Column) -> Column:
    """Split text into an array with one string per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so sums are computed per chunk and then across chunk totals.
    """

    def last_or_zero(sums: Column) -> Column:
        return coalesce(try_element_at(sums, lit(-1)), lit(0))

    def scan(numbers: Column) -> Column:
        return aggregate(
            numbers,
            array().cast("array<bigint>"),
            lambda acc, x: concat(acc, array(last_or_zero(acc) + x)),
        )

    def scan_chunks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_CHUNK_SIZE))
        return transform(
            starts, lambda start: scan(F.slice(numbers, start, _CHUNK_SIZE))
        )

    def add_chunk_offset(chunk: Column, running_total: Column) -> Column:
        return transform(chunk, lambda x: x + running_total - last_or_zero(chunk))

    def merge_chunks(chunks: Column) -> Column:
        return flatten(
            zip_with(chunks, scan(transform(chunks, last_or_zero)), add_chunk_offset)
        )

    return let(let(values, scan_chunks), merge_chunks)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``text`` and ``end``.

    ``end`` is an offset in code points.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        match_structs = arrays_zip(matches, ends).cast(
            "array<struct<text: string, end: bigint>>"
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)
