"""Look up a small set of ids in a large keyed table without shuffling the large table.

Joining a delivery's ids against a store shuffles both sides on the id,
so every run would move the store's whole id column across the network.
When the ids to look up are few enough, they are broadcast instead: the
store is only scanned (one column, pushed down) and probed locally, and
the few matching rows are joined afterwards. Beyond the bound the plain
shuffle join is used, so the result never depends on the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most ids that are broadcast to probe a store (about 50 MB of UUID text).
MAX_BROADCAST_KEYS = 1_000_000


def _few_keys(keys: DataFrame, key: str, limit: int) -> tuple[DataFrame, bool]:
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return wanted, wanted.count() <= limit


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``table`` whose ``key`` occurs in ``keys`` (a DataFrame with a ``key`` column)."""
    wanted, few = _few_keys(keys, key, limit)
    return table.join(F.broadcast(wanted) if few else wanted, key, "left_semi")


def without_stored(rows: DataFrame, store: DataFrame, key: str, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``rows`` whose ``key`` is not in ``store``; the store is probed, not shuffled, when ``rows`` is small.

    NULL keys in ``store`` match nothing, so they never hide a row.
    """
    wanted, few = _few_keys(rows, key, limit)
    stored = store.select(key)
    if few:
        stored = stored.join(F.broadcast(wanted), key, "left_semi").distinct()
    return rows.join(stored, key, "left_anti")
