"""Per-site ridge models, stored in a DataFrame to scale to any number of sites."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    avg,
    col,
    concat,
    get_json_object,
    inline,
    lit,
    map_from_arrays,
    size,
    to_json,
    try_element_at,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.errors import DataError
from gustline.functions.numeric import total
from gustline.models.encoding import Design, indicator_prefix
from gustline.models.fitting import FitStatistics
from gustline.models.moments import (
    KEY,
    compute_partial_moments_by_group,
    pooled,
    deserialize_moments,
)
from gustline.models.power_model import power_from_log
from gustline.models.settings import ModelSettings
from gustline.models.training_set import TrainingSet
from gustline.names import POWER, SITE
from gustline.operators.batches import PACKED, pack_columns
from gustline.operators.skew import join_groups

# `numeric` and `categorical` list the model's input columns and are the same for all sites.
# `coefficients` is aligned with `names`. `centres` and `scales` cover the numeric features, which come first.
SITE_MODEL_SCHEMA = (
    f"{SITE} bigint, n_rows bigint, intercept double, numeric array<string>, categorical array<string>, "
    "names array<string>, coefficients array<double>, centres array<double>, scales array<double>"
)


def fit_site_models(
    data: TrainingSet, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return one model row per site, with its own scaling, one-hot encoding and coefficients. Skips feature selection.

    Only moments are shuffled, never raw rows, so a skewed site costs no more than its share of the scan.
    Moments are grouped by category value and one-hot encoded from each site's own levels, so `data.design`
    needs no levels and one site's categories never widen another site's matrix.
    """
    design, settings = replace(data.design, levels=()), replace(settings, select=False)
    schema = StructType.fromDDL(SITE_MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_site(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = [
            (
                set(zip(design.categorical, json.loads(group_key)[1:], strict=True)),
                partial,
            )
            for batch in batches
            for group_key, partial in zip(
                batch[KEY].to_pylist(), deserialize_moments([batch]), strict=True
            )
        ]
        site_levels = sorted(
            {
                level
                for levels, _ in partials
                for level in levels
                if level[1] is not None
            }
        )
        site_design = replace(
            design,
            levels=tuple(
                sorted(
                    site_levels, key=lambda level: design.categorical.index(level[0])
                )
            ),
        )
        moments = pooled(
            partial.with_constants([level in levels for level in site_design.levels])
            for levels, partial in partials
        )
        model = FitStatistics(site_design, moments).model(settings)
        arrays = (
            model.design.names,
            model.coefficients,
            model.encoding.centres,
            model.encoding.scales,
        )
        row = (
            key[0].as_py(),
            moments.n_rows,
            model.intercept,
            design.numeric,
            design.categorical,
            *arrays,
        )
        yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    group_key = to_json(
        F.array(*(col(name).cast("string") for name in (SITE, *design.categorical)))
    )
    partials_df = compute_partial_moments_by_group(
        replace(data, design=design), group_key
    )
    by_site = partials_df.withColumn(
        SITE, get_json_object(KEY, "$[0]").cast("bigint")
    ).groupBy(SITE)
    return by_site.applyInArrow(fit_site, schema)


def with_site_prediction(
    df: DataFrame, models_df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Score each row with its site's stored model. The prediction is null if the model or a numeric feature is missing."""
    input_cols = models_df.select("numeric", "categorical").first()
    if input_cols is None:
        raise DataError("the table of site models is empty")
    design = Design(tuple(input_cols.numeric), tuple(input_cols.categorical))
    design.check_columns(df)
    return _apply_site_models(
        df.select("*", pack_columns(design.numeric)),
        models_df,
        design,
        output_col,
        keep=df.columns,
    )


def build_site_coefficient_table(data: TrainingSet, models_df: DataFrame) -> DataFrame:
    """Return one row per site and coefficient, including the intercept, with the site's training MAE."""
    predictions_df = _apply_site_models(
        data.rows, models_df, data.design, "prediction", keep=[SITE, POWER]
    )
    mae_df = predictions_df.groupBy(SITE).agg(
        avg(F.abs(col(POWER) - col("prediction"))).alias("train_mae")
    )
    entries = arrays_zip(
        array_append("names", "intercept").alias("feature_name"),
        array_append("coefficients", col("intercept")).alias("coefficient"),
    )
    return models_df.join(mae_df, SITE).select(
        SITE, inline(entries), "n_rows", "train_mae"
    )


def _apply_site_models(
    df: DataFrame,
    models_df: DataFrame,
    design: Design,
    output_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Join each site's model to its rows and score them. The numeric features in `df` must already be packed."""
    n_numeric = len(design.numeric)
    weights = zip_with(
        F.slice("coefficients", 1, n_numeric),
        "scales",
        lambda weight, scale: weight / scale,
    )
    level_arrays = (
        F.slice(array, n_numeric + 1, size(array) - n_numeric)
        for array in ("names", "coefficients")
    )
    params_df = models_df.select(
        SITE,
        *(
            col(column).alias(f"_{column}")
            for column in ("n_rows", "intercept", "centres")
        ),
        weights.alias("_weights"),
        map_from_arrays(*level_arrays).alias("_levels"),
    )
    # Use array functions: with one expression per feature, the generated method exceeds the JVM's size limit.
    terms = zip_with(
        zip_with(PACKED, "_centres", lambda x, centre: x - centre),
        "_weights",
        lambda x, w: x * w,
    )
    weighted_sum = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    levels = (
        concat(lit(indicator_prefix(column)), col(column).cast("string"))
        for column in design.categorical
    )
    offsets = (zeroifnull(try_element_at("_levels", level)) for level in levels)
    prediction = power_from_log(total(col("_intercept"), weighted_sum, *offsets))
    joined_df = join_groups(df, params_df, [SITE], "_n_rows")
    return joined_df.select(
        *(column for column in keep if column != output_col),
        prediction.alias(output_col),
    )
