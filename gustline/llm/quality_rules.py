"""Rejecting documents whose statistics are far from those of their language and source, in built-in functions only.

Fixed rules catch texts that are too short or mostly repeated. The others are measured against a robust estimate
of their group, which junk can't drag along unless it makes up some 40% of the group.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    to_json,
)

from gustline.llm.frames import DOC_ID, LANG, SOURCE, TEXT, attach, stored
from gustline.llm.mcd import (
    GROUP,
    POINT_COLUMN,
    McdSettings,
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from gustline.llm.text_statistics import text_statistics


@dataclass(frozen=True)
class QualityRules:
    """A document is an outlier beyond the ellipsoid that holds `coverage` of a normal group.

    A language and source with fewer than `min_group_points` distinct points is judged by its whole language,
    and a language with as few by the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.9999
    min_group_points: int = 50
    mcd: McdSettings = McdSettings()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per input row: `doc_id`, `lang`, `source`, the `text_statistics`, `base_failed`, `distance` and `kept`.

    The texts are read once. Estimates are made from the distinct points of the documents that pass the fixed
    rules, so copies and repeated rows have no weight. A null language or source is a group of its own. The
    estimate of the whole corpus serves however few its points are, so the distance is null only if no document
    passes the fixed rules. A null or empty text fails them. Other columns are ignored.
    """
    counted = docs.select(
        DOC_ID, LANG, SOURCE, inline(array(text_statistics(col(TEXT))))
    )
    words, axes = col("n_words"), _scaled_features()
    failed = (words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * words
    )
    rows = stored(counted).withColumns(
        {"base_failed": failed, POINT_COLUMN: array(*axes)}
    )

    corpus = lit("[]")
    groups = {
        "own": to_json(array(LANG, SOURCE)),
        "language": to_json(array(LANG)),
        "corpus": corpus,
    }
    points = rows.filter(~col("base_failed")).select(
        explode(array(*groups.values())).alias(GROUP), POINT_COLUMN
    )
    is_usable = (col("n_points") >= rules.min_group_points) | (col(GROUP) == corpus)
    fits = fit_mcd(stored(points.distinct()), len(axes), rules.mcd).filter(is_usable)
    for name, group in groups.items():
        rows = attach(rows, fits, {GROUP: group}, name)

    distance = sqrt(
        squared_mahalanobis_distance(
            len(axes), center="fit.center", precision="fit.precision"
        )
    )
    is_outlier = col("distance") > math.sqrt(
        chi_square_quantile(rules.coverage, len(axes))
    )
    measured = rows.withColumn("fit", coalesce(*groups)).select(
        *counted.columns, "base_failed", distance.alias("distance")
    )
    return measured.withColumn(
        "kept", ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    )


def _scaled_features() -> list[Column]:
    """The statistics, transformed towards symmetry, each in units of the least difference that says anything."""

    def share(part: str, whole: str) -> Column:
        return asin(sqrt(col(part) / greatest(whole, lit(1))))

    return [
        log((col("word_chars") + 1) / (col("n_words") + 1)) / 0.05,
        share("n_symbols", "word_chars") / 0.04,
        share("n_capitals", "word_chars") / 0.08,
        share("n_dup_lines", "n_lines") / 0.2,
        share("n_repeat_words", "n_words") / 0.12,
    ]
