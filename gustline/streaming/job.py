"""Shared file source, checkpointing and output table management for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.settings import Settings
from gustline.sources.files import is_folder, join_path
from gustline.sources.readers import INPUT_SCHEMAS, DataFolder, nan_to_null
from gustline.sources.scratch import materialized
from gustline.sources.table import PartitionedTable, PartitionSpec


def recompute_affected_keys(
    output: PartitionedTable,
    changes: DataFrame,
    sources: Sequence[PartitionedTable],
    transform: Callable[..., DataFrame],
    rebalance: bool = True,
) -> None:
    """Recompute the output rows for the keys in `changes` from the matching source rows.

    If `rebalance` is false, rows are written with the partitioning that `transform` produces.
    """
    if not output.exists():
        output.replace(
            transform(*(source.read() for source in sources)), rebalance=rebalance
        )
        return
    with materialized(changes.select(*output.keys).distinct()) as keys:
        output.replace(
            transform(*(source.lookup(keys) for source in sources)), keys, rebalance
        )


class StreamJob(ABC):
    """Base class for streaming from input tables to an output folder. A new instance resumes from the checkpoint."""

    output: PartitionedTable

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        settings: Settings,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._input = DataFolder(spark, input_folder)
        self._output_folder = output_folder
        self._tables: list[PartitionedTable] = []

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming input DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame) -> None:
        """Apply a micro-batch. Must be idempotent, as a partly or fully processed batch may be replayed."""

    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""
        return self.output.read()

    def start(self) -> StreamingQuery:
        """Start the stream in the background."""
        interval = self.settings.stream.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.foreachBatch(self._process_and_tidy)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", join_path(self._output_folder, "_checkpoint")
        ).start()

    def run(self) -> DataFrame:
        """Run the stream until all available data is processed or, with a trigger interval, until it is stopped."""
        self.start().awaitTermination()
        return self.result()

    def table(
        self, name: str, keys: Sequence[str], partitioning: Sequence[PartitionSpec]
    ) -> PartitionedTable:
        """Register and return a table in the job's output folder."""
        self._tables.append(
            PartitionedTable(
                self.spark, join_path(self._output_folder, name), keys, *partitioning
            )
        )
        return self._tables[-1]

    def arriving(self, table_name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        path = self._input.path(table_name)
        stream_settings = self.settings.stream
        if not is_folder(self.spark, path):
            # The file source requires a directory or a glob, so convert a single-file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        rate_limit = {"maxBytesPerTrigger": stream_settings.max_bytes_per_batch}
        if stream_settings.max_files_per_batch:
            rate_limit = {"maxFilesPerTrigger": stream_settings.max_files_per_batch}
        return nan_to_null(
            self.spark.readStream.schema(INPUT_SCHEMAS[table_name])
            .options(**rate_limit)
            .parquet(path)
        )

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch)
        if self.settings.stream.keep_versions:
            for table in self._tables:
                table.discard_own_superseded(self.settings.stream.keep_versions)
