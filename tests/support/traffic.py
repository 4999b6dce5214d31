"""Helpers to generate synthetic exchange data with realistic hash entropy and to measure shuffle size."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.schemas import TABLES
from tidebook.sources.store import Transaction


def random_hex(seed: str, digits: int = 64) -> str:
    return f"concat('0x', left(sha2(string({seed}), 256), {digits}))"


def generate_table(
    spark: SparkSession, table_name: str, pools: int, hours: int, **column_exprs: str
) -> DataFrame:
    """Generate one row per pool and hour, in chronological order, with one block per hour."""
    column_exprs = {
        "pool_key_hash": random_hex("pool"),
        "token": random_hex("-2 * pool - 1", 40),
        "token0": random_hex("-2 * pool - 1", 40),
        "token1": random_hex("-2 * pool - 2", 40),
        "transaction_hash": random_hex("id + 0.5"),
        "emitter": random_hex("id + 0.25", 40),
        "locker": random_hex("id + 0.75", 40),
        "block_number": "block",
        "block_time": "timestamp_seconds(3600 * block)",
        "hour": "timestamp_seconds(3600 * block)",
        "fee": str(2**60),
        "delta0": "IF(id % 3 = 0, -1000, 1000) * (id + 1)",
    } | column_exprs
    column_types = TABLES[table_name].columns | {"block_time": "timestamp"}
    df = spark.range(pools * hours, numPartitions=1)
    return df.selectExpr(
        "id", f"id % {pools} AS pool", f"id div {pools} AS block"
    ).selectExpr(
        *(
            f"CAST({column_exprs.get(column, 'id + 1')} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        )
    )


def append_hourly_swaps(tx: Transaction, pools: int, hours: int) -> int:
    """Write one swap per pool and hour, and return the number of swaps."""
    tx.replace("blocks", generate_table(tx.spark, "blocks", 1, hours))
    tx.replace("pool_keys", generate_table(tx.spark, "pool_keys", pools, 1))
    tx.replace("swaps", generate_table(tx.spark, "swaps", pools, hours))
    return pools * hours


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the total size in bytes of the shuffle files it leaves on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    job()
    # Unlike Python's stat(), Java's File.length() does not raise if Spark has just cleaned up the file.
    return sum(
        spark._jvm.java.io.File(str(file)).length()
        for file in list_shuffle_files() - existing_files
    )
