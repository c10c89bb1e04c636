"""SparkSession setup for the CLI, and a helper for running independent actions concurrently.

The library itself works with any session and leaves the session's configuration unchanged.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def get_session(app_name: str = "gustline") -> SparkSession:
    """Return the active session, or create one with the master and configuration passed to spark-submit."""
    # Capturing the Python call site of every column accounts for about a third of feature query planning time.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", False
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
