"""Readers for all input tables. They validate schemas and normalize NaN to null once, on read."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import count, lit, nanvl
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gustline.errors import DataError
from gustline.sources import schemas
from gustline.sources.files import exists, fingerprint, glob_relative_paths, join_path
from gustline.sources.formats import load
from gustline.sources.table import Table

# A job's input: a table path, or an unwritten DataFrame from an upstream step.
Source = str | DataFrame

INPUT_SCHEMAS = {
    "wind_forecasts": schemas.FORECAST_LINES,
    "power_wide": schemas.METER_LINES,
    "test_hours": schemas.TEST_HOURS,
    "farm_hours": schemas.HOURS,
    "prior_predictions": schemas.WIDE_PREDICTIONS,
    "score_uploads": schemas.UPLOADS,
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark sorts NaN last and propagates it through sums."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return (
        df.withColumns({name: nanvl(name, lit(None)) for name in double_columns})
        if double_columns
        else df
    )


def check_columns(df: DataFrame, declared_schema: StructType, source_name: str) -> None:
    """Raise a DataError if any declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in declared_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise DataError(f"{source_name}: {'; '.join(mismatches)}")


def read_table(
    spark: SparkSession,
    source: Source,
    declared_schema: StructType | None = None,
    only_declared: bool = False,
) -> DataFrame:
    """Read a job's output, plain Parquet, or a CSV file or folder, validating it against the schema if one is given.

    Extra columns are kept unless `only_declared` is set.
    """
    source_name = "the input" if isinstance(source, DataFrame) else str(source)
    if isinstance(source, DataFrame):
        df = source
    elif (table := Table(spark, source_name)).exists():
        df = table.read()
    elif (
        source_name.endswith(".csv") and exists(spark, source_name)
    ) or glob_relative_paths(spark, source_name, "*.csv"):
        df = _read_csv(
            spark, source_name, declared_schema or StructType(), only_declared
        )
    else:
        df = _read_parquet(spark.read, source_name)
    if declared_schema is not None:
        check_columns(df, declared_schema, source_name)
    return df.select(*declared_schema.names) if only_declared else df


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever the result of read_table for the path may have changed."""
    table = Table(spark, path)
    return (
        ", ".join(table.data_folders()) if table.exists() else fingerprint(spark, path)
    )


@dataclass(frozen=True)
class DataFolder:
    """A folder of input tables, each a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return join_path(self.folder, f"{table_name}.parquet")

    def forecast_lines(self) -> DataFrame:
        """Read all raw forecast lines, including duplicates, revisions and invalid dates."""
        return self.read("wind_forecasts")

    def meter_lines(self) -> DataFrame:
        """Read all raw meter lines. Each covers one site and hour, with a column per farm."""
        return self.read("power_wide")

    def test_hours(self) -> DataFrame:
        """Read the hours for which sites have requested predictions."""
        return self.read("test_hours")

    def farm_hours(self) -> DataFrame:
        """Read archived hours with one forecast each. May contain duplicates."""
        return self.read("farm_hours")

    def prior_predictions(self) -> DataFrame:
        """Read a previous model's predictions, with a column per farm. May contain duplicates."""
        return self.read("prior_predictions")

    def uploads(self) -> DataFrame:
        """Read the files that clients uploaded for scoring. May contain duplicates."""
        return self.read("score_uploads")

    def read(self, table_name: str) -> DataFrame:
        """Read an input table by name."""
        return _read_parquet(
            self.spark.read.schema(INPUT_SCHEMAS[table_name]), self.path(table_name)
        )


def _read_parquet(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return nan_to_null(reader.parquet(path))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise DataError(f"there is no finished table at {path}") from error


def _read_csv(
    spark: SparkSession, path: str, declared_schema: StructType, only_declared: bool
) -> DataFrame:
    """Read CSV files that share a header. Inferring undeclared columns as double or string takes an extra pass."""
    raw_df = spark.read.csv(path, header=True)
    extra_names = [name for name in raw_df.columns if name not in declared_schema.names]
    is_string = dict.fromkeys(extra_names, True)
    if extra_names and not only_declared:
        extra_columns = [raw_df[f"`{name}`"] for name in extra_names]
        string_flags = raw_df.agg(
            *(count(col) > count(col.try_cast("double")) for col in extra_columns)
        ).first()
        is_string = dict(zip(extra_names, string_flags, strict=True))
    fields = [
        (
            declared_schema[name]
            if name in declared_schema.names
            else StructField(name, StringType() if is_string[name] else DoubleType())
        )
        for name in raw_df.columns
    ]
    return nan_to_null(load(spark, [path], StructType(fields), "csv"))
