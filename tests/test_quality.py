"""Delivery checks on rows built for them."""

from gridstats.operators.quality import duplicate_readings


def test_duplicates_are_grouped_only_among_rows_whose_hash_occurs_again(spark):
    nan = float("nan")
    rows = [("a", None, nan), ("a", None, nan), (None, "a", nan), ("b", "b", 0.0), ("b", "b", -0.0), ("c", None, None), ("d", "d", 1.0)]
    found = duplicate_readings(spark.createDataFrame(rows, "x string, y string, z double"))
    assert sorted((r.x, r.y, r.copies) for r in found.collect()) == [("a", None, 2), ("b", "b", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [x") < plan.index("Join LeftSemi") < plan.index("Aggregate [again")
