"""The full build stores its tables; KPI models read back from a stored build
equal the ones computed from the feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from postwise.plans.build import STORED, VIEWS, full_build
from postwise.plans.models import Models
from postwise.sources.tables import new_location, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_full_build_stores_tables_and_feeds_kpis(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = new_location(spark, "test_build")
    result = full_build(spark, data_dir, root)
    counts = {r["table_name"]: r["row_count"] for r in result.row_counts.collect()}
    assert set(counts) == set(STORED) | set(VIEWS)
    for name in STORED:
        assert read_table(spark, f"{root}/{name}").count() == counts[name]
    errors = result.checks.filter((F.col("severity") == "error") & (F.col("failures") > 0)).count()
    fresh_errors = result.freshness.filter(F.col("status") == "error").count()
    assert result.failed == bool(errors or fresh_errors)

    stored = Models.from_build(spark, root, data_dir)
    fresh = Models(spark, data_dir)
    assert _rows(stored.posts_report) == _rows(fresh.posts_report)
    assert _rows(stored.accounts_report) == _rows(fresh.accounts_report)
