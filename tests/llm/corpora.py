"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score _score _fields _digest _row_key _place _spans start n_tokens token_ids decoded set size set_id row_key n_words
    text_digest places spans mentions kind KEPT failed_rules label draw host group groups parsed lines payload sha1
    original offset item words _key_hash tree tile key node serial tree_id message_id depth head body end query term
    rank weight""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        number.translate(str.maketrans("0123456789", "aeiounrstl"))
        for number in numbers
    )


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and ids, unusual characters, and one very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, "a row without an id"),
        (None, None),
        (4, "the same row twice, word for word"),
        (4, "the same row twice, word for word"),
        (5, "one id with this text"),
        (5, "One id with another text"),
        (
            -6,
            "Ärger ÄRGER ärger 漢字 😀😀 e\u0301 a\u00a0b \u2003c\u0085d \x00\x1c\x7f \ufeff İ",
        ),
        (2**62, "it's  they'RE we'll   \n\n x1 2y  ?! <|endoftext|> tail  "),
        (7, generate_text(7, 30_000) + " " + "z" * 20_000 + " " * 5_000 + "end"),
    ]


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(to_arrow_table(table_name, rows))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables as Parquet, with extra columns to test for name collisions. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column_name, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
