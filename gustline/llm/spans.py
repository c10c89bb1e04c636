"""Column expressions for arrays of spans, which are structs with a zero-based `start` and an exclusive `end`.

All expressions use only Spark built-in functions and are subquadratic in the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    concat,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def prefix_sums(array: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Each append copies the array, so sums are computed within blocks and then combined across blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            F.array(initial),
            lambda acc, x: array_append(acc, acc[size(acc) - 1] + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")
        return transform(
            sequence(lit(1), size(values), block_size),
            lambda start: F.slice(values, start, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return let(
            scan(block_sums, lit(0)),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, size(block)),
            ),
        )

    return flatten(let(let(array, split_into_blocks), scan_blocks))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(pairs: Column) -> Column:
        last_index = size(pairs) - 1
        opening = F.filter(
            pairs, lambda pair, i: (i == 0) | (get(pairs, i - 1)["end"] < pair["start"])
        )
        closing = F.filter(
            pairs,
            lambda pair, i: (i == last_index)
            | (pair["end"] < get(pairs, i + 1)["start"]),
        )
        return zip_with(opening["start"], closing["end"], span)

    # With starts and ends sorted independently, there is a gap wherever an end is less than the next start.
    return let(
        let(
            spans,
            lambda arr: zip_with(
                sort_array(arr["start"]), sort_array(arr["end"]), span
            ),
        ),
        merge_sorted,
    )


def find_gaps(merged_spans: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after merged spans in a text. The first and last gap may be empty."""
    return zip_with(
        concat(F.array(lit(0)), merged_spans["end"]),
        concat(merged_spans["start"], F.array(text_length)),
        span,
    )
