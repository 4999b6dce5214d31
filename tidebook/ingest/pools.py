"""Discover pool keys from the stream and resolve the pool that each log references.

A pool is *declared* by any valid initialization log, even an orphaned one, because keys persist across
reorgs. The pool is known from that message onward; ``declared_seq`` is null for keys from a backup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, struct

from tidebook.config import Contracts
from tidebook.functions.pool_keys import (
    pack_config,
    pool_id,
    pool_key_hash,
    split_config,
)
from tidebook.ingest.decode import decode_field_sql
from tidebook.ingest.logs import LOG_KEY, validate_logs
from tidebook.ingest.routes import (
    ORDER_ROUTES,
    ROUTES,
    Route,
    case_by_route,
    get_routes,
)
from tidebook.operators.joins import is_broadcastable, salted_lookup_join, union_all
from tidebook.operators.shuffles import to_hex_sql, pack_columns, unpack_columns
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY

POOL_JOIN_KEY = ["core_address", "pool_id"]


def find_new_pool_keys(
    messages: DataFrame, known_keys: DataFrame, contracts: Contracts
) -> DataFrame:
    """Return the first declaration of each pool in ``messages`` that is not in ``known_keys``, without a key hash."""
    return find_new_pool_keys_in_logs(
        validate_logs(messages, contracts, ["pool_initializations"]), known_keys
    )


def find_new_pool_keys_in_logs(logs: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Like :func:`find_new_pool_keys`, but for already validated logs."""
    route = ROUTES["pool_initializations"]
    fields = (
        f"{decode_field_sql(route, name)} AS {name}"
        for name in ("pool_id", *PAIR_KEY, "config")
    )
    return (
        logs.where(f"route = '{route.name}' AND reason IS NULL")
        .selectExpr("emitter AS core_address", "seq AS declared_seq", *fields)
        .groupBy(*POOL_JOIN_KEY)
        .agg(F.min(struct("declared_seq", *PAIR_KEY, "config")).alias("first"))
        .join(known_keys.select(*POOL_JOIN_KEY), POOL_JOIN_KEY, "left_anti")
        .select(
            *POOL_JOIN_KEY,
            "first.token0",
            "first.token1",
            *split_config("first.config"),
            "first.declared_seq",
        )
    )


def with_key_hash(keys: DataFrame) -> DataFrame:
    return keys.withColumn(POOL_KEY, pool_key_hash(col("core_address"), col("pool_id")))


def get_all_pool_keys(
    messages: DataFrame, stored_keys: DataFrame, contracts: Contracts
) -> DataFrame:
    """Union stored and newly declared pool keys, for reports that identify pools by id. New keys have no key hash."""
    return union_all(stored_keys, find_new_pool_keys(messages, stored_keys, contracts))


def filter_mev_resist_pools(keys: DataFrame, contracts: Contracts) -> DataFrame:
    return keys.where(col("extension") == contracts.mev_resist)


def pack_pool_keys(keys: DataFrame) -> DataFrame:
    """Return pool keys in the format used by contract calls: two tokens and a packed config."""
    config = pack_config(col("extension"), col("fee"), col("tick_spacing"))
    return keys.select(POOL_KEY, *PAIR_KEY, config.alias("config"))


def _order_pool_key_sql(route: Route) -> dict[str, str]:
    """Build SQL for the pool key fields of an order log. The tick spacing is always 0."""
    tokens = ", ".join(
        decode_field_sql(route, name) for name in ("sell_token", "buy_token")
    )
    return {
        "token0": f"least({tokens})",
        "token1": f"greatest({tokens})",
        "fee": decode_field_sql(route, "fee"),
        "extension": "emitter",
    }


def _build_pool_lookup(
    keys: DataFrame, contracts: Contracts, for_orders: bool
) -> DataFrame:
    """Build a lookup table with one row per join key: the pool id and, if the pool accepts orders, the pool key."""
    accepts_orders = f"tick_spacing = 0 AND extension = '{contracts.twamm}'"
    lookup_keys = f"array(pool_id, IF({accepts_orders}, concat_ws('/', token0, token1, fee, extension), NULL))"
    lookup_key = f"explode({lookup_keys})" if for_orders else "pool_id"
    pool_lookup = keys.selectExpr(
        *POOL_JOIN_KEY,
        POOL_KEY,
        *PAIR_KEY,
        "fee",
        "declared_seq",
        f"{lookup_key} AS pool_name",
    )
    return pool_lookup.where("pool_name IS NOT NULL")


def _with_core_address(
    logs: DataFrame, registrations: DataFrame, contracts: Contracts, routes: list[Route]
) -> DataFrame:
    """Add ``core_address``: the log's emitter, or the core contract that registered the emitter as an extension."""
    twamm_registration = (
        registrations.where(col("extension") == contracts.twamm)
        .groupBy("extension")
        .agg(
            F.min("seq").alias("since_seq"),
            F.min("emitter").alias("one_core"),
            F.max("emitter").alias("other_core"),
        )
        .withColumnRenamed("extension", "emitter")
    )
    registered_core_sql = """
        CASE
            WHEN one_core != other_core THEN raise_error(concat('extension ', emitter, ' is registered by two cores'))
            WHEN since_seq <= seq THEN one_core
        END
    """
    core_sql = case_by_route(
        {
            route.name: registered_core_sql if route.contract == "twamm" else "emitter"
            for route in routes
        }
    )
    # Only one extension is configured, so the broadcast side has at most one row.
    joined = logs.join(broadcast(twamm_registration), "emitter", "left")
    return joined.selectExpr(
        "* EXCEPT (since_seq, one_core, other_core)", f"{core_sql} AS core_address"
    )


def resolve_pools(
    logs: DataFrame,
    keys: DataFrame,
    registrations: DataFrame | None,
    contracts: Contracts,
    routes: Sequence[str] | None = None,
) -> DataFrame:
    """Join validated logs to their pools, setting ``reason`` to ``unknown_pool`` if the pool is not yet known.

    ``registrations`` holds the live extension registrations (``seq``, ``emitter``, ``extension``)
    and is only required for TWAMM routes. If the lookup table is too large to broadcast, hot pool
    keys are salted, and logs with no pool reference bypass the shuffle.
    """
    selected_routes = get_routes(routes)

    def build_lookup_key_sql(route: Route) -> str:
        if route.finds_pool_by == "pool_id":
            return decode_field_sql(route, "pool_id")
        return f"concat_ws('/', {', '.join(_order_pool_key_sql(route).values())})"

    if registrations is None:
        logs = logs.withColumn("core_address", col("emitter"))
    else:
        logs = _with_core_address(logs, registrations, contracts, selected_routes)
    lookup_key = case_by_route(
        {
            route.name: build_lookup_key_sql(route)
            for route in selected_routes
            if route.finds_pool_by
        }
    )
    keyed_logs = logs.selectExpr(
        "*", f"string(IF(reason IS NULL, {lookup_key}, NULL)) AS pool_name"
    )
    pool_lookup = _build_pool_lookup(
        keys,
        contracts,
        for_orders=any(route.finds_pool_by == "order_key" for route in selected_routes),
    )
    join_keys = ["core_address", "pool_name"]
    if is_broadcastable(pool_lookup):
        joined = keyed_logs.join(pool_lookup, join_keys, "left")
    else:
        pool_logs = _shuffle_join_pools(
            keyed_logs.where("pool_name IS NOT NULL"), pool_lookup, join_keys
        )
        joined = union_all(pool_logs, keyed_logs.where("pool_name IS NULL"))
    is_unknown_pool = (
        "pool_name IS NOT NULL AND (pool_id IS NULL OR declared_seq > seq)"
    )
    return joined.selectExpr(
        "* EXCEPT (reason, pool_name, declared_seq)",
        f"IF({is_unknown_pool}, 'unknown_pool', reason) AS reason",
    )


def _shuffle_join_pools(
    logs: DataFrame, pool_lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join logs to pools, shuffling hex columns as binary and omitting ``data`` when it equals the hex payload."""
    payload_hex = to_hex_sql("payload")
    hex_columns = (
        *join_keys,
        "pool_id",
        POOL_KEY,
        *PAIR_KEY,
        "emitter",
        "transaction_hash",
    )
    compact_logs = logs.withColumn(
        "_spelled", expr(f"data = {payload_hex}")
    ).withColumn("data", expr("IF(_spelled, '', data)"))
    joined = salted_lookup_join(
        pack_columns(compact_logs, hex_columns),
        pack_columns(pool_lookup, hex_columns),
        join_keys,
        spread_by=LOG_KEY,
        how="left",
    )
    return (
        unpack_columns(joined, hex_columns)
        .withColumn("data", expr(f"IF(_spelled, {payload_hex}, data)"))
        .drop("_spelled")
    )


def compute_order_pool_hashes(
    messages: DataFrame, stored_keys: DataFrame, contracts: Contracts
) -> DataFrame:
    """Compute the pool id and key hash of every pool referenced by an order, and flag whether the pool is known."""
    key_exprs = (
        f"{sql} AS {name}"
        for name, sql in _order_pool_key_sql(ROUTES[ORDER_ROUTES[0]]).items()
    )
    order_pools = (
        validate_logs(messages, contracts, ORDER_ROUTES)
        .where("reason IS NULL")
        .selectExpr(*key_exprs)
        .distinct()
    )
    known_keys = get_all_pool_keys(messages, stored_keys, contracts).where(
        col("core_address") == contracts.core
    )
    return (
        order_pools.select(
            *PAIR_KEY, pack_config(col("extension"), col("fee"), lit(0)).alias("config")
        )
        .withColumn("pool_id", pool_id(col("token0"), col("token1"), col("config")))
        .join(known_keys.select(*POOL_JOIN_KEY), "pool_id", "left")
        .select(
            *PAIR_KEY,
            "config",
            "pool_id",
            pool_key_hash(lit(contracts.core), col("pool_id")).alias(POOL_KEY),
            isnotnull("core_address").alias("known"),
        )
    )
