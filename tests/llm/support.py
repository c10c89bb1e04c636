"""Helpers for building small, fully synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_fixture_folder

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "ta", "ru", "so", "pi", "na", "we"),
    "bb": ("sch", "ung", "ät", "ber", "ich", "ne", "zug", "öl", "ver", "ta"),
    "cc": ("да", "ни", "ко", "вы", "же", "ст", "ро", "мы", "ль", "по"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 -- !!",
    "It's  a\u00a0b \u2003 c\x85 d\n\n e\x1c f \u3000\n",
    "\ufeffe\u0301 ΟΔΟΣ İß 漢字かな 😀👩\u200d🔬 \x00 end",
    "a<|endoftext|> <|endoftext|>b <|startoftext|> <|endof",
)

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "_work",
    "_WORK_",
    "row",
    "key_high",
    "block",
    "node",
    "count",
    "start",
    "data",
    "group",
    "a.b",
)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate random words of one to four syllables, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choices(" \n", (15, 1))[0] for word in words)[:-1]


def make_document_table(rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of ID, text and, optionally, language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return table.append_column(
        "n_chars", pc.utf8_length(table["text"]).cast(pa.int64())
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned document DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def load_fixture_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Load a shared fixture table as a list of dicts."""
    return pq.read_table(
        Path(get_fixture_folder(scale)) / f"{table_name}.parquet"
    ).to_pylist()


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the given Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
