"""tallyline: reconcile a company ledger against bank statements on Spark.

The library loads raw system and bank CSV deliveries, rejects bad files
whole, keeps the first row seen for every id, pairs ledger rows with bank
lines one-to-one on (batch, date, direction, exact amount) with a
deterministic id tie-break, keeps the resulting match map between runs and
reports totals and the rows left over on each side.

Every operator is a DataFrame-in, DataFrame-out function built from
Spark's built-in expressions, so Catalyst can push filters into the Parquet
scans, prune columns and plan the shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
