"""Integrity checks that run inside a transaction, so that a failure prevents the commit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, xxhash64

from tidebook.analytics.audits import key_checks
from tidebook.functions.times import HOUR
from tidebook.operators.joins import union_all
from tidebook.sources.schemas import TABLES
from tidebook.sources.tables import Tables

# Key columns with dense, sequential values, mapped to the SQL that converts them to ordinals.
_KEY_ORDINAL_SQL = {
    "hour": f"unix_seconds(hour) div {HOUR}",
    "depth_level": "depth_level",
}


class IntegrityError(ValueError):
    """Raised when written tables violate a constraint that their readers rely on."""


def require_unique_keys(tables: Tables, table_names: Iterable[str]) -> None:
    """Raise ``IntegrityError`` if any of the named tables has duplicate keys.

    Distinct fingerprints imply distinct keys, so the full keys are shuffled only for tables with a fingerprint collision.
    """
    collision_dfs = (
        _find_fingerprint_collisions(tables[name], TABLES[name].key).select(
            lit(name).alias("table")
        )
        for name in table_names
    )
    if not (
        tables_with_collisions := [
            name for (name,) in union_all(*collision_dfs).distinct().collect()
        ]
    ):
        return
    duplicate_dfs = (
        tables[name]
        .groupBy(*TABLES[name].key)
        .count()
        .where("count > 1")
        .selectExpr(
            f"'{name}' AS table",
            f"string(struct({', '.join(TABLES[name].key)})) AS key",
        )
        for name in tables_with_collisions
    )
    if (
        first_duplicate := union_all(*duplicate_dfs)
        .agg(F.min(struct("table", "key")))
        .first()[0]
    ):
        raise IntegrityError(
            f"{first_duplicate.table} has several rows for the key {first_duplicate.key}"
        )


def _find_fingerprint_collisions(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Find duplicate (hash, bit) key fingerprints. Up to 64 consecutive hours or levels share one hash and shuffle row."""
    ordinal_column = next(
        (column for column in key_columns if column in _KEY_ORDINAL_SQL), None
    )
    ordinal_expr = f"bigint(coalesce({_KEY_ORDINAL_SQL.get(ordinal_column, 0)}, 0))"
    return (
        df.groupBy(
            xxhash64(
                *(column for column in key_columns if column != ordinal_column),
                expr(f"shiftright({ordinal_expr}, 6)"),
            )
        )
        .agg(
            expr(
                f"count(*) > bit_count(bit_or(shiftleft(1L, int({ordinal_expr} & 63)))) AS clash"
            )
        )
        .where("clash")
    )


def validate_event_integrity(tables: Tables) -> None:
    """Check that event ids are unique across all fact tables and that every referenced block and pool exists."""
    if failed_checks := key_checks(tables).where("violations > 0").collect():
        raise IntegrityError(
            ", ".join(
                f"{check.check_name}: {check.violations} events"
                for check in failed_checks
            )
        )
