"""Approximate operators stay within their stated error bounds."""

import random
from collections import Counter

from colcensus.operators.profiling import approx_column_profile, column_profile
from colcensus.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    # Made-up skewed token stream: a Zipf-like vocabulary over many tasks.
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(16)
    true = Counter(words)
    n = len(words)
    eps = 0.001
    top = heavy_hitters(df, k=20, epsilon=eps).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert true[r.word] <= r.cnt_estimate <= true[r.word] + eps * n
    kth = sorted(true.values(), reverse=True)[19]
    must = {w for w, c in true.items() if c > kth + 2 * eps * n}
    assert must <= {r.word for r in top}


def test_approx_profile_close_to_exact(spark):
    rows = [(i % 997, float(i % 50) if i % 7 else float("nan"), None if i % 5 == 0 else f"s{i % 300}")
            for i in range(20000)] + [(1, -0.0, "s1"), (2, 0.0, "s2")]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    exact = {r.column_name: r.n_distinct for r in column_profile(df).collect()}
    approx = {r.column_name: r.n_distinct_approx for r in approx_column_profile(df).collect()}
    # Exact counts include NULL as a value; the sketch counts non-NULL values.
    exact_non_null = {"a": exact["a"], "b": exact["b"], "c": exact["c"] - 1}
    for c, e in exact_non_null.items():
        assert abs(approx[c] - e) <= max(0.05 * e, 2)
