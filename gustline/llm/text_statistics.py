"""Counts that describe a text, as built-in functions of its row alone. A null text is empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gustline.llm.spans import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_statistics(text: Column) -> Column:
    """A struct of bigint counts.

    - `n_words`: runs of anything but ASCII white space; `word_chars`: the code points in them
    - `n_symbols`: the characters #*$%&|<>; `n_capitals`: capital letters that follow another one
    - `n_lines`: lines with a word; `n_dup_lines`: those of them that equal an earlier line
    - `n_repeat_words`: words inside any run of three words that the text has twice or more
    """
    text = coalesce(text, lit(""))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}(?=\p{Lu})")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(filled_lines, lambda lines: counts(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the runs of three words puts equal ones side by side."""
    n_runs = size(words) - 2
    members = (
        F.slice(words, first, n_runs).alias(name)
        for first, name in enumerate("abc", start=1)
    )
    in_order = sort_array(arrays_zip(*members, sequence(lit(1), n_runs).alias("at")))

    def covered(runs: Column) -> Column:
        def equals_previous(number: Column) -> Column:
            run, previous = runs[number], runs[number - 1]
            return (
                (run["c"] == previous["c"])
                & (run["b"] == previous["b"])
                & (run["a"] == previous["a"])
            )

        def places(number: Column) -> Column:
            return array(
                *(
                    runs[number - back]["at"] + step
                    for back in (0, 1)
                    for step in range(3)
                )
            )

        repeats = F.filter(sequence(lit(1), n_runs - 1), equals_previous)
        return size(array_distinct(flatten(transform(repeats, places))))

    return let(in_order, covered)
