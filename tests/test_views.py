"""The staging views show the rows of the staging models, and rows that land later."""

import pytest

from chatcost import queries as Q
from chatcost.plans.views import create_staging_views, staging_views
from chatcost.schemas import RAW


@pytest.mark.parametrize("size", ["sf0001", "odd"])
def test_views_equal_staging_models(spark, size, request):
    folder = request.getfixturevalue(size)
    counts = {r["view_name"]: r["n_rows"] for r in staging_views(spark, folder).collect()}
    assert len(counts) == 7
    for name, n in counts.items():
        view, model = spark.table(name), getattr(Q, name)(spark, folder)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in model.schema]
        assert n == model.count() and view.exceptAll(model).count() == 0, name


def test_rows_that_land_later_show(spark, tmp_path):
    """Made-up plans, and no other rows."""
    for table, schema in RAW.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    create_staging_views(spark, str(tmp_path))
    assert spark.table("stg_plans").count() == 1 and spark.table("stg_models").count() == 1
    plans = spark.createDataFrame([("plan_a", "Free", None, None), ("plan_b", "Other", None, None)], RAW["raw_plans"])
    plans.write.mode("append").parquet(str(tmp_path / "raw_plans.parquet"))
    assert spark.table("stg_plans").count() == 2
