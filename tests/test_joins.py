"""The hot-key split lookup equals a plain left join."""

from compare import diff_rows
from parcelpoint.operators.joins import hot_keys, split_lookup_join


def test_split_lookup_join_equals_left_join(spark):
    # A third of the rows share key 0; some keys have no match.
    left = spark.range(3000).selectExpr("id AS row_id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id % 97 END AS k")
    right = spark.range(0, 90).selectExpr("id AS k", "id * 1.5 AS v")
    hot = hot_keys(left, "k", share=0.05, least=100)
    assert [r.k for r in hot.collect()] == [0]
    got = split_lookup_join(left, right, "k", hot, parts=5).select("row_id", "k", "v")
    want = left.join(right, "k", "left").select("row_id", "k", "v")
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    assert hot_keys(left, "k").count() == 0  # few rows need no split
