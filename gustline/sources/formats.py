"""Supported file formats, with options shared between reads and writes."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.names import FARM_NAME, TIME
from gustline.registry import Registry

# Only arrival timestamps need fractional seconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Features derived from a single measure repeat as often as it does, so enable dictionary encoding for all columns.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": True,
}

# A higher zstd level finds repeated values within arrays, and Parquet v2 delta-encodes the hourly timestamps.
_HIGH_COMPRESSION_PARQUET_OPTIONS = _COMPACT_PARQUET_OPTIONS | {
    "parquet.compression.codec.zstd.level": 3,
    "parquet.writer.version": "v2",
}

FORMATS: Registry[dict] = Registry(
    "file format",
    {
        "parquet": {},
        "csv": {
            "header": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "timestampNTZFormat": f"{_TIMESTAMP_FORMAT}[.SSSSSS]",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        },
    },
)


def save(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    tight: bool = False,
) -> None:
    """Write a DataFrame to a path that must not exist yet. `tight` trades speed for higher Parquet compression."""
    writer = df.write.format(file_format).options(**FORMATS[file_format])
    if file_format == "parquet":
        writer = writer.options(
            **(_HIGH_COMPRESSION_PARQUET_OPTIONS if tight else _COMPACT_PARQUET_OPTIONS)
        )
    elif [name for name, data_type in df.dtypes if data_type == "timestamp_ntz"] == [
        TIME
    ]:
        writer = writer.option("timestampNTZFormat", _TIMESTAMP_FORMAT)
    writer.partitionBy(*partition_by).save(path)


def load(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files with an explicit schema, returning the columns in schema order."""
    reader = (
        spark.read.format(file_format).options(**FORMATS[file_format]).schema(schema)
    )
    df = reader.load(list(paths))
    if file_format == "csv" and FARM_NAME in schema.names:
        # Empty CSV fields are read as null, but a farm name may be empty and is never null.
        df = df.fillna({FARM_NAME: ""})
    return df if df.columns == schema.names else df.select(*schema.names)


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for a small report, such as a model's coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
