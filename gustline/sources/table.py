"""Versioned output tables with atomic commits.

Each write puts its files in a new subfolder and then commits a record to `_versions` listing the
folders that make up the table. An interrupted job therefore leaves the previous version readable,
readers never see uncommitted output, and a read is a plain scan of the listed folders.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.types import IntegerType, StructField, StructType

from gustline.errors import DataError
from gustline.names import SITE, TIME
from gustline.sources.files import (
    VersionLog,
    resolve_hadoop_path,
    glob_relative_paths,
    join_path,
)
from gustline.sources.formats import load, save
from gustline.sources.scratch import materialized

_DATA_PREFIX = "data-"
_WRITTEN_IN = "_written_in"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition level whose integer value is derived from one column by a SQL expression."""

    column: str
    expression: str

    @property
    def name(self) -> str:
        """The partition column name, which prefixes the partition folder names."""
        return f"{self.column}_part"


def by_site(num_buckets: int = 256) -> PartitionSpec:
    """Partition by site ID into a fixed number of buckets."""
    return PartitionSpec(SITE, f"pmod({SITE}, {num_buckets})")


def partition_by_months(months: int = 1, column: str = TIME) -> PartitionSpec:
    """Partition into periods of the given number of calendar months."""
    return PartitionSpec(
        column, f"(12 * year({column}) + month({column}) - 1) div {months}"
    )


class Table:
    """A versioned table that is fully overwritten by each job run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.partitioning: tuple[PartitionSpec, ...] = ()
        self._log = VersionLog(spark, join_path(folder, "_versions"))
        self._own_parts: set[str] = set()

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._log.last_number()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage.

        `check` validates the written rows before they become visible to readers, and can raise to abort the commit.
        """
        folder_name = self._new_name()
        save(rows, join_path(self.folder, folder_name), file_format, partition_by)
        written_df = load(
            self.spark, [join_path(self.folder, folder_name)], rows.schema, file_format
        )
        if check is not None:
            check(written_df)
        self._publish(folder_name, rows.schema, file_format=file_format)
        return written_df

    def read(self, version_column: str | None = None) -> DataFrame:
        """Read the current snapshot. If given, `version_column` holds the version in which each row was written."""
        snapshot = self._state()
        df = self._scan(snapshot, snapshot["parts"])
        return (
            df.withColumnRenamed(_WRITTEN_IN, version_column)
            if version_column
            else df.drop(_WRITTEN_IN)
        )

    def data_folders(self) -> list[str]:
        """Return the current version's data folders, which any reader of their file format can open."""
        return [join_path(self.folder, part) for part in self._state()["parts"]]

    def superseded_folders(self) -> list[str]:
        """Return folders left by older versions and interrupted runs, for a retention policy to delete between runs."""
        snapshot = self._state()
        all_parts = glob_relative_paths(
            self.spark,
            self.folder,
            f"{_DATA_PREFIX}*" + "/*=*" * len(snapshot["layout"]),
        )
        return [
            join_path(self.folder, part)
            for part in sorted(set(all_parts) - set(snapshot["parts"]))
        ]

    def discard_own_superseded(self, keep_versions: int) -> None:
        """Delete folders written by this instance that the latest `keep_versions` versions no longer reference."""
        retained_versions = range(self.version(), 0, -1)[: max(keep_versions, 1)]
        for part in self._own_parts.difference(
            *(self._log.read(version)["parts"] for version in retained_versions)
        ):
            fs, part_path = resolve_hadoop_path(
                self.spark, join_path(self.folder, part)
            )
            fs.delete(part_path, True)
            self._own_parts.remove(part)

    def _state(self) -> dict:
        snapshot = self._log.last()
        if snapshot is None:
            raise DataError(f"no table has been finished at {self.folder}")
        return snapshot

    def _scan(self, snapshot: dict, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot["schema"])
        paths = [join_path(self.folder, part) for part in parts]
        if not snapshot["layout"]:
            return load(self.spark, paths, schema, snapshot["format"]).withColumn(
                _WRITTEN_IN, lit(snapshot["version"])
            )
        versioned_schema = StructType(
            [*schema, StructField(_WRITTEN_IN, IntegerType())]
        )
        return (
            load(self.spark, paths, versioned_schema)
            if paths
            else self.spark.createDataFrame([], versioned_schema).limit(0)
        )

    def _new_name(self) -> str:
        return f"{_DATA_PREFIX}{self.version() + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _save(
        self,
        rows: DataFrame,
        folder_name: str,
        *outer_columns: str,
        rebalance: bool = True,
    ) -> None:
        """Write the data files. Rebalancing produces one file per small partition and splits large ones as needed."""
        partition_columns = self._levels()
        output_df = rows.withColumns(partition_columns)
        if partition_columns and rebalance:
            output_df = output_df.hint("rebalance", *outer_columns, *partition_columns)
        save(
            output_df,
            join_path(self.folder, folder_name),
            partition_by=[*outer_columns, *partition_columns],
        )

    def _levels(self) -> dict[str, Column]:
        return {spec.name: expr(spec.expression) for spec in self.partitioning}

    def _publish(
        self,
        folder_name: str,
        schema: StructType,
        retained_parts: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        new_parts = glob_relative_paths(
            self.spark, self.folder, folder_name + "/*=*" * len(self.partitioning)
        )
        layout = [spec.expression for spec in self.partitioning]
        record = {
            "format": file_format,
            "layout": layout,
            "parts": [*retained_parts, *new_parts],
            "schema": schema.jsonValue(),
        }
        self._log.append(record)
        self._own_parts.update(new_parts)

    def _remainder(
        self, keys: DataFrame | None, schema: StructType
    ) -> tuple[list[str], list[DataFrame]]:
        """Return the data retained when replacing `keys`: unaffected partitions, and rows that must be rewritten."""
        return [], []


class PartitionedTable(Table):
    """A partitioned, copy-on-write table. Each update rewrites only the affected partitions.

    Keys must not be null. A key may have many rows, but they must all be in one partition. Updates are
    idempotent, so a stream can safely replay a batch after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        *partitioning: PartitionSpec,
    ) -> None:
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.partitioning = partitioning

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        """Upsert `rows`, replacing all existing rows with the same keys.

        To also delete keys, pass `keys`: a materialized DataFrame of all keys to replace, including those in `rows`.
        Disabling `rebalance` skips the shuffle before the write, which suits tasks that each hold few table partitions.
        """
        if self.exists() and keys is None:
            with materialized(rows) as materialized_df:
                self.replace(materialized_df, materialized_df, rebalance)
        elif not self.exists() or not keys.isEmpty():
            (retained_parts, retained_dfs), folder_name = (
                self._remainder(keys, rows.schema),
                self._new_name(),
            )
            versioned_df = rows.withColumn(_WRITTEN_IN, lit(self.version() + 1))
            self._save(
                _union_all(versioned_df, retained_dfs), folder_name, rebalance=rebalance
            )
            self._publish(folder_name, rows.schema, retained_parts)

    def merge(
        self,
        rows: DataFrame,
        resolve_conflicts: Callable[[DataFrame, Sequence[str], Column], DataFrame],
    ) -> None:
        """Merge `rows` into the table. Partitions in which no incoming row is kept remain unchanged.

        `resolve_conflicts` takes the incoming and existing rows, the grouping columns and each row's version, and
        returns the rows to keep. One range shuffle by partition and key serves both conflict resolution and the write.
        """
        version = self.version() + 1
        folder_name = self._new_name()
        partition_columns = self._levels()
        candidates_df, existing_parts = rows.withColumn(_WRITTEN_IN, lit(version)), []
        if self.exists():
            snapshot = self._state_for(rows.schema)
            candidates_df, existing_parts = (
                candidates_df.unionByName(
                    self._scan(snapshot, self._parts_of(snapshot, rows))
                ),
                snapshot["parts"],
            )
        group_columns = [*partition_columns, *self.keys]
        staging_path = join_path(self.folder, folder_name)
        merged_df = resolve_conflicts(
            candidates_df.withColumns(partition_columns).repartitionByRange(
                *group_columns
            ),
            group_columns,
            col(_WRITTEN_IN),
        )
        save(merged_df, staging_path, partition_by=list(partition_columns))

        staged_parts = changed_parts = glob_relative_paths(
            self.spark, self.folder, folder_name + "/*=*" * len(partition_columns)
        )
        if existing_parts:
            upserted_df = self._scan(snapshot, staged_parts).filter(
                col(_WRITTEN_IN) == version
            )
            changed_parts = self._parts_of(
                snapshot | {"parts": staged_parts}, upserted_df
            )
        should_commit = bool(changed_parts) or not self.exists()
        for part in (
            set(staged_parts) - set(changed_parts) if should_commit else [folder_name]
        ):
            fs, part_path = resolve_hadoop_path(
                self.spark, join_path(self.folder, part)
            )
            fs.delete(part_path, True)
        if should_commit:
            replaced_partitions = {part.partition("/")[2] for part in changed_parts}
            self._publish(
                folder_name,
                rows.schema,
                [
                    part
                    for part in existing_parts
                    if part.partition("/")[2] not in replaced_partitions
                ],
            )

    def add_new(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self.replace(self.unseen(rows))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        if not self.exists():
            return rows
        return rows.join(
            self.near(rows).select(*self.keys), self.keys, "left_anti"
        ).select(*rows.columns)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of `lookup_df` on all of its columns."""
        stored_df = self.near(lookup_df)
        return stored_df.join(
            lookup_df.distinct(), lookup_df.columns, "left_semi"
        ).select(*stored_df.columns)

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Read the partitions that `lookup_df` maps to, pruning on whichever partition source columns it has."""
        snapshot = self._state()
        return self._scan(snapshot, self._parts_of(snapshot, lookup_df)).drop(
            _WRITTEN_IN
        )

    def _parts_of(self, snapshot: dict, lookup_df: DataFrame) -> list[str]:
        if snapshot["layout"] != [spec.expression for spec in self.partitioning]:
            raise DataError(
                f"{self.folder} is partitioned differently: by {' and '.join(snapshot['layout']) or 'nothing'}"
            )
        pruning_specs = [
            spec for spec in self.partitioning if spec.column in lookup_df.columns
        ]
        partition_names = (
            concat(lit(f"{spec.name}="), expr(spec.expression).cast("string"))
            for spec in pruning_specs
        )
        target_partitions = set(
            map(tuple, lookup_df.select(*partition_names).distinct().collect())
        )
        depths = [1 + self.partitioning.index(spec) for spec in pruning_specs]
        return [
            part
            for part in snapshot["parts"]
            if tuple(part.split("/")[depth] for depth in depths) in target_partitions
        ]

    def _remainder(
        self, keys: DataFrame | None, schema: StructType
    ) -> tuple[list[str], list[DataFrame]]:
        if keys is None or not self.exists():
            return [], []
        snapshot = self._state_for(schema)
        affected_parts = self._parts_of(snapshot, keys)
        retained_df = self._scan(snapshot, affected_parts).join(
            keys.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return sorted(set(snapshot["parts"]) - set(affected_parts)), [retained_df]

    def _state_for(self, schema: StructType) -> dict:
        snapshot = self._state()
        stored_schema = StructType.fromJson(snapshot["schema"])
        if {field.simpleString() for field in stored_schema} != {
            field.simpleString() for field in schema
        }:
            raise DataError(
                f"{self.folder} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        return snapshot


def split_and_write(
    rows: DataFrame,
    column: str,
    outputs: Mapping[str, tuple[Table, Sequence[str]]],
    keys: DataFrame | None = None,
    rebalance: bool = True,
) -> None:
    """Write to multiple tables in a single pass over `rows`, without caching.

    `outputs` maps each value of `column` to a table and its columns. The tables must share a file system and
    partitioning. If `keys` is given, only those keys are replaced in keyed tables. Columns outside a table's
    schema are still written to its files, so they should be null in that table's rows.
    """
    first_table = next(iter(outputs.values()))[0]
    staging_name = first_table._new_name()
    schemas = {}
    retained_parts = {}
    if first_table.partitioning:
        versions = (
            when(col(column) == value, table.version() + 1)
            for value, (table, _) in outputs.items()
        )
        rows = rows.withColumn(_WRITTEN_IN, coalesce(*versions))
    for value, (table, columns) in outputs.items():
        schemas[value] = rows.select(*columns).schema
        retained_parts[value], retained_dfs = table._remainder(keys, schemas[value])
        rows = _union_all(
            rows, [df.withColumn(column, lit(value)) for df in retained_dfs]
        )
    first_table._save(rows, staging_name, column, rebalance=rebalance)

    for value, (table, _) in outputs.items():
        folder_name = table._new_name()
        fs, staging_path = resolve_hadoop_path(
            table.spark,
            join_path(first_table.folder, staging_name, f"{column}={value}"),
        )
        final_path = resolve_hadoop_path(
            table.spark, join_path(table.folder, folder_name)
        )[1]
        if not (
            fs.mkdirs(staging_path)
            and fs.mkdirs(final_path.getParent())
            and fs.rename(staging_path, final_path)
        ):
            raise DataError(f"the rows for {table.folder} couldn't be moved there")
        table._publish(folder_name, schemas[value], retained_parts[value])


def _union_all(rows: DataFrame, other_dfs: Sequence[DataFrame]) -> DataFrame:
    for other_df in other_dfs:
        rows = rows.unionByName(other_df, allowMissingColumns=True)
    return rows
