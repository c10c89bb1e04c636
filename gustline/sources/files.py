"""Small-file utilities for any Hadoop file system that Spark can access."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from gustline.errors import DataError


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern, relative to that folder."""
    escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", str(folder))
    fs, glob_path = resolve_hadoop_path(spark, join_path(escaped_folder, pattern))
    matches = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(glob_path) or ()
    )
    return sorted("/".join(segments[-1 - pattern.count("/") :]) for segments in matches)


def is_same_file_system(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths share a file system, so that files can be moved between them."""
    return (
        len({resolve_hadoop_path(spark, path)[0].getUri().toString() for path in paths})
        == 1
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a single indented JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under the path is added, removed or rewritten.

    It is computed from file paths, sizes and modification times; file contents are not read.
    """
    if not exists(spark, path):
        return "absent"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} files, {} bytes, {}".format(
        *files_df.agg(count("*"), F.sum("length"), digest).first()
    )


class VersionLog:
    """An append-only log of JSON records, versioned from 1. Records are immutable and committed atomically.

    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty, without listing the folder."""
        version, step = 0, 1
        while step:
            if exists(self._spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def read(self, version: int) -> dict:
        """Return the record for the given version."""
        if not exists(self._spark, self._path(version)):
            raise DataError(f"{self._folder} has no version {version}")
        return read_json(self._spark, self._path(version))

    def last(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        version = self.last_number()
        return read_json(self._spark, self._path(version)) if version else None

    def append(self, record: dict) -> int:
        """Append a record and return its version, which is also stored in its "version" field."""
        version = self.last_number() + 1
        temp_path = join_path(self._folder, f"_draft-{uuid.uuid4().hex}")
        write_json(self._spark, temp_path, {**record, "version": version})
        fs, final_path = resolve_hadoop_path(self._spark, self._path(version))
        if fs.exists(final_path) or not fs.rename(
            resolve_hadoop_path(self._spark, temp_path)[1], final_path
        ):
            raise DataError(f"another writer took version {version} of {self._folder}")
        return version

    def _path(self, version: int) -> str:
        return join_path(self._folder, f"{version:08d}.json")
