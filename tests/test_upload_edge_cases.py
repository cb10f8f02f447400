"""Profiles, reports and word counts on small uploads built here, including odd rows."""

from pyspark.sql import functions as F

from colcensus.operators import devices as D
from colcensus.operators import uploads as U
from colcensus.operators import words as W
from colcensus.sources.uploads import device_upload_lines, text_lines
from tests.conftest import make_tables

DEVICES = [
    "handle,device_id,device_type,device_os,country",
    "h_1,d_1,phone,os_1,c_1",
    "h_1,d_2,tablet,os_1,c_1",
    "-1,d_3,phone,os_2,c_2",
    "h-10,d_4,phone,,c_2",
    "h_2,d_4,phone,os_2,c_1",
]


def _lines(upload_id, texts, start=0, step=1):
    return [(upload_id, start + i * step, t) for i, t in enumerate(texts)]


def test_device_report_with_and_without_header(spark):
    u, l = make_tables(spark, [(1, "devices.csv")], _lines(1, DEVICES, step=3))
    tagged = device_upload_lines(u, l)
    rep = D.device_report(tagged).collect()[0]
    assert (rep.total_records, rep.num_uniq_handles, rep.num_unique_deviceid,
            rep.num_unique_devicetypes, rep.num_unique_deviceos, rep.num_unique_dev_country) == (5, 3, 4, 2, 3, 2)
    pub = D.device_report(tagged, include_header=True).collect()[0]
    assert (pub.total_records, pub.num_uniq_handles, pub.num_unique_deviceid,
            pub.num_unique_devicetypes, pub.num_unique_deviceos, pub.num_unique_dev_country) == (6, 4, 5, 3, 4, 3)
    miss = D.device_missing_report(tagged).collect()[0]
    assert (miss.n_missing, miss.n_exact_marker, miss.pct_missing) == (2, 1, 40.0)


def test_profile_handles_bom_crlf_repeated_header_and_short_rows(spark):
    ok = ["\ufeffa,b\r", "1,x\r", "a,b", "1,y", "2,\r", "3,x,extra"]
    short = ["a,b", "1,2", "3"]
    blank = ["a,b", "", "1,2"]
    header_only = ["k,v"]
    u, l = make_tables(spark, [(1, "ok.CSV "), (2, "short.csv"), (3, "blank.csv"), (4, "h.csv"),
                               (5, "empty.csv")],
                       _lines(1, ok, 10) + _lines(2, short) + _lines(3, blank) + _lines(4, header_only))
    prof = {(r.upload_id, r.pos): r for r in U.profile_uploads(u, l).collect()}
    assert set(prof) == {(1, 0), (1, 1), (4, 0), (4, 1)}
    assert (prof[(1, 0)].column_name, prof[(1, 0)].n_distinct, prof[(1, 0)].total_records) == ("a", 3, 4)
    assert (prof[(1, 1)].n_distinct, prof[(1, 1)].total_records) == (3, 4)  # x, y and ''
    assert prof[(4, 0)].total_records == 0 and prof[(4, 1)].n_distinct == 0
    fails = {r.upload_id: r.reason for r in U.profile_failures(u, l).collect()}
    assert fails == {2: "short data line", 3: "short data line", 5: "no lines"}
    lenient = {(r.upload_id, r.pos): r.n_distinct for r in U.profile_uploads_lenient(u, l).collect()}
    assert lenient[(2, 1)] == 2  # '2' and NULL
    assert lenient[(3, 0)] == 2 and lenient[(3, 1)] == 2  # '' and '1'; NULL and '2'


def test_profile_json_keeps_last_duplicate_name(spark):
    u, l = make_tables(spark, [(1, "c.csv")], _lines(1, ["a,a,total_records", "1,x,p", "1,y,p"]))
    import json
    res = U.profile_result_json(U.profile_uploads(u, l)).collect()[0].result
    assert json.loads(res) == {"a": 2, "total_records": 1}
    assert list(json.loads(res)) == sorted(json.loads(res))


def test_word_count_tokenizer_edge_cases(spark):
    text = "\ufeffa  b\r|\r|A a\tb |café a|end".split("|")
    u, l = make_tables(spark, [(7, "notes.txt")], _lines(7, text))
    got = {r.word: r.cnt for r in W.word_count(text_lines(u, l)).collect()}
    assert got == {"": 3, "A": 1, "a": 2, "a\tb": 1, "b": 1, "café": 1, "end": 1}
    spaces = sum(t.rstrip("\r").count(" ") for t in text)
    assert sum(got.values()) == len(text) + spaces


def test_quote_aware_extraction(spark):
    rows = ['k,v', '1,"x,y"', '2,"say ""hi"""', '3,"open', '4,"ab"c', '5', '', 'k,v']
    u, l = make_tables(spark, [(1, "q.csv")], _lines(1, rows))
    parsed = U.csv_parsed_lines(u, l)
    cells = {(r.line_no, r.pos): r.value for r in U.extract_csv_cells(parsed).collect()}
    assert cells[(1, 1)] == "x,y"
    assert cells[(2, 1)] == 'say "hi"'
    assert cells[(5, 0)] == "5" and cells[(5, 1)] is None
    assert not any(ln in (3, 4, 6, 7) for ln, _ in cells)
    rejected = sorted(r.line_no for r in U.csv_rejected_lines(parsed).collect())
    assert rejected == [3, 4]
    mism = {r.line_no: (r.n_naive, r.n_parsed) for r in U.quote_split_mismatch(u, l).collect()}
    assert mism == {1: (3, 2), 2: (2, 2), 3: (2, None), 4: (2, None)}


def test_device_rows_quarantine_short_lines(spark):
    u, l = make_tables(spark, [(1, "devices.csv")], _lines(1, DEVICES[:2] + ["h_9,d_9", "", DEVICES[0]]))
    rows, quarantine = D.device_upload_rows(device_upload_lines(u, l))
    assert [r.handle for r in rows.collect()] == ["h_1"]
    assert sorted((r.line_no, r.n_fields) for r in quarantine.collect()) == [(2, 2), (3, 1)]


def test_duplicate_uploads_ignore_line_numbers(spark):
    a = ["x", "y", "x"]
    u, l = make_tables(spark, [(1, "a.txt"), (2, "b.txt"), (3, "c.txt"), (4, "d.txt")],
                       _lines(1, a) + _lines(2, a, start=100, step=7) + _lines(3, ["x", "x", "y"])
                       + _lines(4, a, start=5))
    groups = {r.upload_id: (r.group_id, r.n_uploads, r.n_lines) for r in U.duplicate_uploads(l).collect()}
    assert groups == {1: (1, 3, 3), 2: (1, 3, 3), 4: (1, 3, 3)}


def test_validation_reports_each_upload(spark):
    u, l = make_tables(spark, [(1, "v.csv"), (2, "e.csv"), (3, "t.txt")],
                       _lines(1, ["\ufeffa,b\r", "1\r", "", "1,2,3"]) + _lines(3, ["hello"]))
    rep = {r.upload_id: r for r in U.upload_validation(u, l).collect()}
    r1 = rep[1]
    assert (r1.n_lines, r1.has_bom, r1.n_crlf, r1.n_blank, r1.header_width, r1.n_short, r1.n_long,
            r1.status) == (4, True, 2, 1, 2, 2, 1, "ragged")
    assert rep[2].status == "empty" and rep[2].n_lines == 0 and rep[2].max_line_chars is None
    assert rep[3].header_width is None and rep[3].status == "ok"


def test_profile_drift_between_versions(spark):
    u, l = make_tables(spark, [(1, "same.csv"), (2, "same.csv"), (3, "same.csv"), (4, "other.csv")],
                       _lines(1, ["a,b", "1,x", "2,x"]) + _lines(2, ["a,b,c", "1,x,p", "1,y,q", "3,z,r"])
                       + _lines(3, ["a", "1", ""]) + _lines(4, ["a", "1"]))
    prof = U.profile_uploads(u, l)
    drift = {(r.upload_id, r.pos): r for r in U.upload_profile_drift(U.upload_versions(u, l), prof).collect()}
    assert set(drift) == {(2, 0), (2, 1), (2, 2), (3, 0)}
    r = drift[(2, 0)]
    assert (r.version, r.n_distinct, r.prev_n_distinct, r.distinct_delta, r.prev_total_records) == (2, 2, 2, 0, 2)
    assert drift[(2, 1)].distinct_delta == 2 and drift[(2, 2)].prev_n_distinct is None
    assert (drift[(3, 0)].version, drift[(3, 0)].n_distinct, drift[(3, 0)].prev_upload_id) == (3, 2, 2)


def test_normalized_value_report_counts_merges_and_null(spark):
    rows = spark.createDataFrame(
        [("iOS", "US"), ("ios ", "us"), (" IOS", None), (None, "US"), ("android", ""), ("", "Ü")],
        "device_os string, country string")
    got = {r.column_name: (r.n_distinct_raw, r.n_distinct_normalized, r.n_values_merged, r.n_rows_changed)
           for r in D.normalized_value_report(rows, cols=("device_os", "country")).collect()}
    # device_os: iOS, ios , IOS, NULL, android, '' -> ios, NULL, android, ''
    assert got["device_os"] == (6, 4, 2, 3)
    # country: US, us, NULL, '', Ü -> us, NULL, '', ü
    assert got["country"] == (5, 4, 1, 3)


def test_column_types_patterns_and_inferred_type(spark):
    rows = ["id,amount,flag,day,at,note,gone",
            "1,1.5,true,2016-02-01,2016-02-01T04:16:12Z,x,",
            "+2,.5,FALSE,2016-02-02,2016-02-01 04:16,7,",
            "-3,1e5,False,,2016-02-01,y\r,",  # CR inside a field after the line's own CR is stripped
            "4,-2,,2016-13-40,2016-02-01T04:16:12.250+02:00,,",
            "id,amount,flag,day,at,note,gone",  # a repeated header is not data
            "5"]  # a short line only has its first field
    u, l = make_tables(spark, [(1, "t.csv")], _lines(1, [r + "\r" for r in rows]))
    headers = U.delimited_headers(u, l)
    got = {r.column_name: r for r in U.column_types(U.delimited_lines(u, l, headers), headers).collect()}
    assert (got["id"].n_values, got["id"].n_integer, got["id"].inferred_type) == (5, 5, "integer")
    assert (got["amount"].n_integer, got["amount"].n_decimal, got["amount"].inferred_type) == (1, 3, "decimal")
    assert (got["flag"].n_boolean, got["flag"].n_empty, got["flag"].inferred_type) == (3, 1, "boolean")
    # month 13 still has the date shape: the rule is about form, not calendar validity
    assert (got["day"].n_date, got["day"].inferred_type) == (3, "date")
    assert (got["at"].n_date, got["at"].n_timestamp, got["at"].inferred_type) == (1, 3, "timestamp")
    assert (got["note"].n_integer, got["note"].inferred_type) == (1, "string")
    assert (got["gone"].n_values, got["gone"].n_empty, got["gone"].inferred_type) == (4, 4, "empty")


def test_a_devices_upload_with_only_a_header_is_reported(spark):
    from colcensus.operators.devices import device_missing_report, device_report
    from colcensus.sources.uploads import device_upload_lines

    header = "handle,device_id,device_type,device_os,country"
    u, l = make_tables(spark, [(1, "a.csv"), (2, "b.csv")], [(1, 1, header), (2, 4, header), (2, 5, "-1,d,t,o,c")])
    lines = device_upload_lines(u, l)
    assert sorted(map(tuple, device_report(lines).collect())) == [(1, 0, 0, 0, 0, 0, 0), (2, 1, 0, 1, 1, 1, 1)]
    assert sorted(map(tuple, device_missing_report(lines).collect())) == [(1, 0, 0, 0, None), (2, 1, 1, 1, 100.0)]


def test_a_large_upload_is_joined_and_counted_in_many_tasks(spark):
    from colcensus.operators.words import word_count
    from colcensus.sources.uploads import LINE_PARTS, text_lines

    u, l = make_tables(spark, [(1, "a.txt"), (2, "b.txt")], [(1 + (k % 9 == 0), k, f"w{k % 7} x") for k in range(900)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = word_count(text_lines(u, l))
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(upload_id" in plan and "_part" in plan
        assert any("hashpartitioning(upload_id" in x and "word" in x for x in plan.splitlines())
        assert sum(r[-1] for r in counts.collect()) == 1800
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert LINE_PARTS > 1
