"""Output folders and lineage cuts."""

import os

from tableprep.sources.storage import cut_lineage, new_folder, work_root


def test_new_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = work_root(spark)
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root) and not os.path.exists(a)


def test_cut_lineage_keeps_rows_and_shortens_the_plan(spark):
    df = spark.range(100).toDF("x")
    for _ in range(5):
        df = df.union(df.limit(1))
    cut = cut_lineage(df, "probe")
    assert sorted(r[0] for r in cut.collect()) == sorted(r[0] for r in df.collect())
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
