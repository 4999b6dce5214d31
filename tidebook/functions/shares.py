"""Exact pro rata budget allocation using arbitrary-precision weights, which Spark's types cannot divide exactly."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidebook.sources.schemas import AMOUNT_TYPE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_pro_rata_shares(
    budgets: pa.Array, weights: pa.Array, totals: pa.Array
) -> pa.Array:
    rows = zip(budgets.to_pylist(), weights.to_pylist(), totals.to_pylist())
    return pa.array(
        [int(budget) * int(weight) // int(total) for budget, weight, total in rows],
        pa.decimal128(38, 0),
    )


def share_of(budget: Column, weight: Column, total: Column) -> Column:
    """Return ``floor(budget * weight / total)`` for an amount and two decimal strings. Inputs must be non-null."""
    return arrow_udf(_compute_pro_rata_shares, AMOUNT_TYPE)(budget, weight, total)
