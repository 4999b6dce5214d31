"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    transform,
    unhex,
    zip_with,
)

from tidebook.llm.arrays import SLICE_BYTES, slice_texts
from tidebook.llm.workers import with_memory_cleanup
from tidebook.operators.joins import unique_column_name


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sha256_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of a text, used as a join key because ids may be missing or duplicated."""
    return unhex(sha2(coalesce_empty(text), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A lambda would otherwise re-evaluate it for every element."""
    return transform(array(value), body)[0]


def let_pair(
    first: Column, second: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Like :func:`let`, but bind two values."""
    return zip_with(array(first), array(second), body)[0]


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one result with an Arrow UDF.

    Each task calls ``mapper_factory`` once to create a function that processes a slice of texts.
    That function and its state are freed when the task ends.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_mapper = cache(mapper_factory)
        for texts in batches:
            for row_slice in slice_texts(texts, slice_bytes):
                yield get_mapper()(texts[row_slice])

    @arrow_udf(result_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_cleanup(map_batches)(batches)

    return map_texts_udf(text)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
