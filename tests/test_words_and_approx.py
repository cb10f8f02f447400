"""Case-folded counts against Python, approximate jobs against exact answers on the tables."""

import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from colcensus.operators import words as W
from colcensus.plans import device_jobs, upload_jobs, web_jobs, word_jobs
from colcensus.sources.tables import read_table
from colcensus.sources.uploads import text_lines
from tests.conftest import make_tables


def _key(w):
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", w).casefold())


def test_casefold_counts_match_python(spark):
    words = ["Kaash", "KAASH", "kaash", "kaash,", "Stra\u00dfe", "STRASSE", "cafe\u0301", "caf\u00e9", ""]
    u, l = make_tables(spark, [(1, "t.txt")], [(1, 0, " ".join(words))])
    got = {r.word: (r.cnt, r.n_forms) for r in
           W.word_count_casefold(W.word_count(text_lines(u, l), by=())).collect()}
    want = defaultdict(lambda: [0, set()])
    for w in words:
        if w:
            want[_key(w)][0] += 1
            want[_key(w)][1].add(w)
    assert got == {k: (c, len(f)) for k, (c, f) in want.items()}
    assert got["kaash"] == (3, 3) and got["strasse"] == (2, 2)


def test_casefold_on_tables(spark, sf001):
    got = {r.word: (r.cnt, r.n_forms) for r in word_jobs.word_count_casefold(spark, sf001).collect()}
    raw = {r.word: r.cnt for r in word_jobs.global_word_count(spark, sf001).collect()}
    want = defaultdict(lambda: [0, 0])
    for w, c in raw.items():
        if w:
            want[_key(w)][0] += c
            want[_key(w)][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def _close(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_upload_profile_within_bounds(spark, sf001):
    exact = {(r.upload_id, r.pos): r for r in upload_jobs.profile_uploads(spark, sf001).collect()}
    approx = {(r.upload_id, r.pos): r for r in upload_jobs.approx_upload_profile(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert a.total_records == e.total_records and a.column_name == e.column_name
        assert _close(a.n_distinct_approx, e.n_distinct)


def test_approx_device_profiles_within_bounds(spark, sf001):
    rows = read_table(spark, sf001, "device_rows")
    approx = {r.column_name: r for r in device_jobs.approx_device_rows_profile(spark, sf001).collect()}
    for c in rows.columns:
        exact = rows.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert _close(approx[c].n_distinct_approx, exact), c
    by_country = {r.country: r for r in device_jobs.approx_devices_by_country(spark, sf001).collect()}
    exact = {r.country: r for r in rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("d"),
        F.count_distinct(F.when(~F.coalesce(F.col("handle").contains("-1"), F.lit(True)),
                                F.col("handle"))).alias("h")).collect()}
    assert set(by_country) == set(exact)
    for k, e in exact.items():
        a = by_country[k]
        assert a.n_rows == e.n and _close(a.n_devices_approx, e.d) and _close(a.n_handles_approx, e.h)


def test_approx_quantiles_rank_error(spark, sf001):
    from colcensus.operators.web import with_route
    req = with_route(read_table(spark, sf001, "web_requests"))
    values = defaultdict(list)
    for r in req.select("method", "route", "response_ms").collect():
        values[(r.method, r.route)].append(r.response_ms)
    for r in web_jobs.approx_response_quantiles(spark, sf001).collect():
        vs = sorted(values[(r.method, r.route)])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_approx_top_words_bounds(spark, sf001):
    exact = Counter({r.word: r.cnt for r in word_jobs.global_word_count(spark, sf001).collect() if r.word})
    n = sum(exact.values())
    top = word_jobs.approx_top_words(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 100
    for r in top:
        assert exact[r.word] <= r.cnt_estimate <= exact[r.word] + 0.0001 * n
    c100 = sorted(exact.values(), reverse=True)[99]
    must = {w for w, c in exact.items() if c > c100 + 0.0002 * n}
    assert must <= {r.word for r in top}
