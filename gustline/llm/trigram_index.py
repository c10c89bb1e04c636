"""An inverted index from trigrams to documents, in built-in functions only.

A posting list is a bitmap over document ids, stored as one row per block of 64 ids. So a trigram that is in
every document is spread over all blocks, and a Boolean query is a few bitwise operations per block.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    try_element_at,
)

from gustline.llm.frames import DOC_ID, TEXT
from gustline.llm.spans import let
from gustline.llm.trigram_query import AllOf, Query, collect_trigrams

# Texts are unrolled in overlapping stretches of this many bytes, so that no row per position holds a long text.
_CHUNK_BYTES = 1024


def doc_block_id() -> Column:
    """The block that holds a document's bit. Rows that share an id share the bit, and a missing id counts as 0."""
    return shiftright(_doc_id_or_zero(), 6)


def doc_bit_mask() -> Column:
    """The mask of a document's bit within its block."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), _doc_id_or_zero().bitwiseAND(63).cast("int")
    )


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """The postings (`trigram`, `block`, `bits`) of all three-byte strings in the lower-cased texts.

    An index that is kept for rules yet to come holds all trigrams. One for known rules needs `only` theirs,
    and then shuffles next to nothing. Null texts and those under three bytes have no postings.
    """

    def stretches(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data) - 2, lit(1)), lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(data, start, _CHUNK_BYTES + 2))

    cut = docs.select(
        doc_block_id().alias("block"),
        doc_bit_mask().alias("bit"),
        explode(let(lower(TEXT).cast("binary"), stretches)).alias("stretch"),
    ).filter(length("stretch") >= 3)
    positions = cut.select(
        "*", explode(sequence(lit(1), length("stretch") - 2)).alias("at")
    )
    found = positions.select(
        substring("stretch", col("at"), 3).cast("string").alias("trigram"),
        "block",
        "bit",
    )
    if only is not None:
        found = found.filter(col("trigram").isin(sorted(only)))
    postings = found.groupBy("trigram", "block").agg(bit_or("bit").alias("bits"))
    return postings.withColumn("trigram", col("trigram").cast("binary"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Per `block` with any candidate, the array `candidates`: for each query, the bits of the documents that fulfil it.

    Each query must demand some trigram.
    """
    wanted = sorted(set().union(*map(collect_trigrams, queries)))
    postings = index.withColumn("trigram", col("trigram").cast("string")).filter(
        col("trigram").isin(wanted)
    )
    blocks = postings.groupBy("block").agg(
        map_from_entries(collect_list(struct("trigram", "bits"))).alias("of")
    )

    def bits(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("of", lit(query)), lit(0))
        if isinstance(query, AllOf):
            return reduce(
                lambda left, right: left.bitwiseAND(right), map(bits, query.parts)
            )
        return reduce(lambda left, right: left.bitwiseOR(right), map(bits, query.parts))

    searched = blocks.select(
        "block", array(*map(bits, queries)).cast("array<bigint>").alias("candidates")
    )
    return searched.filter(exists("candidates", lambda found: found != 0))


def _doc_id_or_zero() -> Column:
    return coalesce(DOC_ID, lit(0)).cast("bigint")
