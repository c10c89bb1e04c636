"""Streaming jobs that score uploaded feature files with a saved model. Retried uploads are deduplicated."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gustline.functions.text import parse_decimal
from gustline.models.store import ModelStore
from gustline.names import POWER, SITE, SPEED
from gustline.operators.uploads import (
    LINE,
    UPLOAD,
    UploadSchema,
    get_accepted_lines,
    inspect_uploads,
    filter_rejected_uploads,
    verdicts,
)
from gustline.profiling.summaries import prediction_errors
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources.scratch import materialized
from gustline.sources.table import PartitionSpec, partition_by_months
from gustline.streaming.job import StreamJob, recompute_affected_keys

_SITE_DAY_KEYS = (SITE, "received_on")

# Upload IDs follow arrival order, so a batch spans few partitions. The modulo caps the total partition count.
_UPLOAD_PARTITIONING = (PartitionSpec(UPLOAD, f"pmod({UPLOAD} div 65536, 4096)"),)
_DATE_PARTITIONING = (partition_by_months(column="received_on"),)


class _UploadStream(StreamJob):
    """Scores each batch's valid uploads and appends rejected ones to `quarantine` with the rejection reason."""

    # Header columns required in addition to the model's features.
    also_required: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        model_folder: str,
        output_folder: str,
        settings: Settings = Settings(),
        model: str = "power",
    ) -> None:
        super().__init__(spark, input_folder, output_folder, settings)
        self.model = ModelStore(spark, model_folder).load(model).model
        string_columns = (*self.model.design.categorical, *self.also_required)
        self.layout = UploadSchema(
            self.model.design.numeric, string_columns, settings.uploads.header_names
        )
        self.quarantine = self.table("quarantine", [UPLOAD], _UPLOAD_PARTITIONING)
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Initialise the output table and any auxiliary tables."""

    @abstractmethod
    def store(self, scored: DataFrame) -> None:
        """Write the accepted lines, which contain the parsed fields and a `prediction` column."""

    def source(self) -> DataFrame:
        return self.arriving("score_uploads")

    def process(self, batch: DataFrame) -> None:
        with materialized(inspect_uploads(batch, self.layout)) as inspected:
            scored = get_accepted_lines(inspected, self.layout).withColumn(
                "prediction", self.model.prediction()
            )
            rejected = filter_rejected_uploads(verdicts(inspected))
            run_concurrently(
                self.spark,
                lambda: self.store(scored),
                lambda: self.quarantine.add_new(rejected),
            )


class ScoreUploads(_UploadStream):
    """Appends a prediction for each line of every valid upload to the `predictions` table."""

    def open_tables(self) -> None:
        self.output = self.table("predictions", [UPLOAD], _UPLOAD_PARTITIONING)

    def store(self, scored: DataFrame) -> None:
        speed_columns = [SPEED] if SPEED in self.layout.numbers else []
        self.output.add_new(
            scored.select(
                UPLOAD, LINE, *self.layout.texts, *speed_columns, "prediction"
            )
        )


class BacktestUploads(_UploadStream):
    """Writes actual and predicted power for labelled uploads to `predictions`, and metrics to `upload_errors`."""

    also_required = ("date", POWER)

    def open_tables(self) -> None:
        self.output = self.table("predictions", [UPLOAD], _UPLOAD_PARTITIONING)
        self.upload_errors = self.table("upload_errors", [UPLOAD], _UPLOAD_PARTITIONING)

    def store(self, scored: DataFrame) -> None:
        lines = _parse_actual_power(scored).select(
            UPLOAD, LINE, col("date").alias("date_text"), POWER, "prediction"
        )
        self.output.add_new(lines)
        recompute_affected_keys(
            self.upload_errors, lines, [self.output], _compute_upload_errors
        )

    def result(self) -> DataFrame:
        """Return the predictions joined with each upload's mean absolute error."""
        errors = self.upload_errors.read().select(
            UPLOAD, col("mae").alias("upload_mae")
        )
        return self.output.read().join(errors, UPLOAD)


class DailyUploadErrors(_UploadStream):
    """Maintains `daily_errors` by aggregating the metrics in `upload_errors` by site and date received."""

    also_required = ("date", POWER)

    def open_tables(self) -> None:
        self.upload_errors = self.table("upload_errors", [UPLOAD], _DATE_PARTITIONING)
        self.output = self.table("daily_errors", _SITE_DAY_KEYS, _DATE_PARTITIONING)

    def store(self, scored: DataFrame) -> None:
        lines = _parse_actual_power(scored).withColumn(
            "received_on", col("received_at").cast("date")
        )
        errors = prediction_errors(
            lines, "prediction", [UPLOAD, *_SITE_DAY_KEYS]
        ).filter("n_compared > 0")
        self.upload_errors.add_new(errors)
        recompute_affected_keys(
            self.output, errors, [self.upload_errors], _aggregate_daily_errors
        )


def _parse_actual_power(scored: DataFrame) -> DataFrame:
    return scored.withColumn(POWER, parse_decimal(col(POWER)))


def _compute_upload_errors(lines: DataFrame) -> DataFrame:
    return prediction_errors(lines, "prediction", [UPLOAD])


def _aggregate_daily_errors(upload_errors: DataFrame) -> DataFrame:
    n_lines = F.sum("n_compared")
    means = (
        (F.sum(col(name) * col("n_compared")) / n_lines).alias(name)
        for name in ("mae", "mse")
    )
    return upload_errors.groupBy(*_SITE_DAY_KEYS).agg(
        count("*").alias("n_uploads"), n_lines.alias("n_lines"), *means
    )
