"""Every source row of a load is accounted for once."""

from __future__ import annotations

from crumbline import jobs
import scenario as sc


def test_sums_equal_what_the_load_publishes(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = jobs.load_reconciliation(spark, base).collect()
    assert all(r.source_rows == r.repeated_rows + r.rejected_rows + r.published_rows for r in rows)
    assert min(min(r[2:]) for r in rows) >= 0
    published = {r.table_name: r.row_count for r in jobs.load_with_quarantine(spark, base).collect()}
    for table in ("products", "customers", "memberships", "sales"):
        assert sum(r.published_rows for r in rows if r.table_name == table) == published[table]
