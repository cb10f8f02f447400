"""Property checks against brute-force Python on generated uploads and device rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from colcensus.functions.fields import is_missing
from colcensus.operators import uploads as U
from colcensus.operators import words as W
from colcensus.operators.devices import handle_missing_stats
from colcensus.operators.graph import connected_components
from colcensus.sources.uploads import text_lines
from tests.conftest import make_tables

# Pieces of made-up lines: spaces, commas, the marker, tabs, CRs, composed and
# decomposed accents and byte-order marks.
PIECES = st.sampled_from(list("ab ,-1\t\r") + ["\u00e9", "e\u0301", "\ufeff"])
LINE = st.lists(PIECES, max_size=12).map("".join)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _clean(lines):
    out = []
    for i, v in enumerate(lines):
        if v.endswith("\r"):
            v = v[:-1]
        if i == 0 and v.startswith("\ufeff"):
            v = v[1:]
        out.append(v)
    return out


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=15))
def test_word_count_matches_python(spark, lines):
    u, l = make_tables(spark, [(1, "t.txt")], [(1, i * 2, v) for i, v in enumerate(lines)])
    got = {r.word: r.cnt for r in W.word_count(text_lines(u, l)).collect()}
    expected = Counter(tok for v in _clean(lines) for tok in v.split(" "))
    assert got == dict(expected)


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=15))
def test_profile_matches_python(spark, lines):
    u, l = make_tables(spark, [(1, "p.csv")], [(1, i, v) for i, v in enumerate(lines)])
    clean = _clean(lines)
    header = clean[0].split(",")
    data = [v.split(",") for v in clean[1:] if v != clean[0]]
    fails = any(len(f) < len(header) for f in data)
    got = {r.pos: (r.column_name, r.n_distinct, r.total_records) for r in U.profile_uploads(u, l).collect()}
    if fails:
        assert got == {}
    else:
        assert got == {p: (n, len({f[p] for f in data}), len(data)) for p, n in enumerate(header)}


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("h-1x"), max_size=4)), max_size=30))
def test_present_plus_missing_is_total(spark, handles):
    df = spark.createDataFrame([(h,) for h in handles], "handle string")
    r = handle_missing_stats(df).collect()[0]
    assert r.n_present + r.n_missing == r.total_records == len(handles)
    assert r.n_missing == sum(1 for h in handles if h is None or "-1" in h)
    assert df.where(is_missing("handle")).count() == r.n_missing


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=25))
def test_components_match_union_find(spark, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(f"n{a:02d}"), find(f"n{b:02d}")
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {f"n{a:02d}" for e in edges for a in e}
    expected = {}
    for n in nodes:
        expected.setdefault(find(n), set()).add(n)
    want = {n: min(group) for group in expected.values() for n in group}
    df = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}") for a, b in edges], "src string, dst string")
    iso = spark.createDataFrame([(n,) for n in sorted(nodes)] or [("n99",)], "node string")
    got = {r.node: r.label for r in connected_components(df, iso).collect()}
    if not nodes:
        want = {"n99": "n99"}
    assert got == want


def test_identity_clusters_match_union_find_on_table(spark, sf001):
    from colcensus.operators.devices import device_identity_clusters

    rows = spark.read.parquet(f"{sf001}/device_rows.parquet").select("handle", "device_id").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    handles = set()
    for h, d in rows:
        if h is None or "-1" in h:
            continue
        handles.add(h)
        find(("h", h))
        if d is not None:
            a, b = find(("h", h)), find(("d", d))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        hs = sorted(n[1] for n in members if n[0] == "h")
        nd = sum(1 for n in members if n[0] == "d")
        for h in hs:
            want[h] = (hs[0], len(hs), nd)
    got = {r.handle: (r.cluster_id, r.n_handles, r.n_devices)
           for r in device_identity_clusters(spark.read.parquet(f"{sf001}/device_rows.parquet")).collect()}
    assert got == want
