"""Jobs that keep their result: stored rows equal the report, and a rerun changes nothing."""

import pytest
from conftest import rows_of

from patronage.plans import cubes, facts, lifecycle, masterdata, stored

JOBS = [(module, name) for module in (lifecycle, facts, cubes, masterdata)
        for name in vars(module) if not name.startswith("_") and callable(getattr(stored, name, None))
        and getattr(stored, name).__module__ == stored.__name__]


@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
def test_stored_rows_equal_the_report(spark, sf001, tmp_path, module, name):
    options = {} if name == "star_join_sales" else {"root": str(tmp_path)}
    report = getattr(module, name)(spark, sf001)
    first = getattr(stored, name)(spark, sf001, **options)
    assert first.dtypes == report.dtypes
    expected = rows_of(report.collect())
    assert rows_of(first.collect()) == expected
    assert rows_of(getattr(stored, name)(spark, sf001, **options).collect()) == expected


def test_other_months_stay(spark, sf001, tmp_path):
    may = rows_of(stored.product_fact_monthly(spark, sf001, str(tmp_path), month="2019-05").collect())
    june = rows_of(stored.product_fact_monthly(spark, sf001, str(tmp_path)).collect())
    kept = spark.read.parquet(str(tmp_path / "product-fact"))
    assert may and june and kept.count() == len(may) + len(june)
