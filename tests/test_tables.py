"""The stored tables as SQL views."""

from __future__ import annotations

from tallyline.sources.tables import register_views


def test_views_answer_sql(spark, tables_root):
    names = register_views(spark, str(tables_root / "sf0.001"))
    assert "ledger_store" in names
    row = spark.sql("SELECT count(*) AS n, count(DISTINCT trx_id) AS ids FROM ledger_store").first()
    assert row.n == row.ids > 0
