"""A synthetic pool and swap logs for tests that run an indexer against a store."""

from pathlib import Path

from tests.support.chain import address, encode_log, pool_key
from tests.support.rows import Row
from tidebook.config import DEFAULT_CONTRACTS, IndexerConfig
from tidebook.sources.store import Store

BLOCKS_PER_DAY = 144
POOL = pool_key(address(1), address(2), 2**62, 10, DEFAULT_CONTRACTS.mev_resist)
SWAPS_ONLY_CONFIG = IndexerConfig(routes=("swaps",))


def make_swap_log(amount: int, pool: Row = POOL, log_position: int = 1) -> Row:
    swap_fields = {
        "delta0": amount,
        "delta1": -amount,
        "liquidity_after": 9,
        "tick_after": amount,
    }
    return encode_log("swaps", log_position, pool_id=pool.pool_id, **swap_fields)


def make_deposit_log(pool, amount: int, log_position: int):
    bounds = {"lower_bound": -10_000, "upper_bound": 10_000}
    return encode_log(
        "position_updates",
        log_position,
        pool_id=pool.pool_id,
        **bounds,
        liquidity_delta=amount,
        delta0=amount,
    )


def corrupt_part(store: Store, part) -> None:
    """Corrupt a part's Parquet files so that any job that reads them fails."""
    for file in (Path(store.root.removeprefix("file:")) / part.path).glob("*.parquet"):
        file.write_bytes(b"not Parquet")


def get_changed_partitions(before, after, table_name: str) -> set[str]:
    return {
        part.partition
        for part in set(before.parts[table_name]) ^ set(after.parts[table_name])
    }


def collect_block_numbers(tables) -> list[int]:
    return sorted(block.block_number for block in tables["blocks"].collect())
