"""Sketch-based estimates stay within their stated bounds."""

import math

from pyspark.sql import functions as F

from tidings.operators import approx as A


def test_heavy_hitters_bounds(spark):
    # A skewed made-up tag stream: one tag a third of all rows, a long tail.
    rows = [("#hot",)] * 3000 + [(f"#t{i % 400}",) for i in range(5000)] + \
           [(f"#w{i}",) for i in range(1000)]
    df = spark.createDataFrame(rows, "hashtag string").repartition(6)
    total = len(rows)
    exact = {}
    for (t,) in rows:
        exact[t] = exact.get(t, 0) + 1
    tenth = sorted(exact.values(), reverse=True)[9]
    eps = 0.01
    out = A.approx_top_items(df, "hashtag", k=10, relative_error=eps).collect()
    assert [r["rank"] for r in out] == list(range(1, 11))
    for r in out:
        assert exact[r.hashtag] >= tenth - eps * total
        assert abs(r.n_est - exact[r.hashtag]) <= eps * total
    returned = {r.hashtag for r in out}
    assert all(t in returned for t, c in exact.items() if c > tenth + eps * total)


def test_misra_gries_reduce_keeps_capacity():
    import pandas as pd
    counts = pd.Series({"a": 10, "b": 5, "c": 3, "d": 1})
    reduced = A._misra_gries_reduce(counts, 2)
    assert dict(reduced) == {"a": 7, "b": 2}


def test_quantiles_rank_bound(spark):
    values = [float(v) for v in range(1, 2001)] + [5.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "engagement double")
    out = {r.q: r for r in A.approx_quantiles(df, "engagement").collect()}
    ordered = sorted(values)
    n = len(values)
    for q, r in out.items():
        assert r.n_values == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.engagement]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n
    empty = A.approx_quantiles(df.where(F.col("engagement") < 0), "engagement").collect()
    assert all(r.engagement is None and r.n_values == 0 for r in empty)
