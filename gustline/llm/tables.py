"""Reading corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from gustline.sources.files import is_folder, resolve_hadoop_path, join_path

# A single file below this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. A small single file is repartitioned across all cores by its first column (the id)."""
    path = join_path(data_dir, f"{name}.parquet")
    df, (fs, hadoop_path) = spark.read.parquet(path), resolve_hadoop_path(spark, path)
    if (
        is_folder(spark, path)
        or fs.getFileStatus(hadoop_path).getLen() > _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
