"""Raw file readers over files written by the test."""

import pytest

from colcensus.operators.uploads import profile_uploads
from colcensus.operators.words import count_upload_words
from colcensus.sources import files


def _write(path, data: bytes):
    path.write_bytes(data)
    return str(path)


def test_text_and_header_readers(spark, tmp_path):
    f = _write(tmp_path / "1.csv", b"\xef\xbb\xbfk,v\r\n1,\"x,y\"\r\n\r\n3,z\n")
    # Spark's text reader drops the byte-order mark at the start of a file.
    assert [r.value for r in files.read_lines(spark, f).collect()] == ["k,v", '1,"x,y"', "", "3,z"]
    assert [(r.pos, r.name) for r in files.read_header(spark, f).collect()] == [(0, "k"), (1, "v")]
    numbered = files.read_numbered_lines(spark, f).collect()
    assert [r.line_no for r in numbered] == sorted(r.line_no for r in numbered)


def test_delimited_reader_modes(spark, tmp_path):
    f = _write(tmp_path / "d.csv", b"a,b\n1,2\n3\n1,2,3\n")
    with pytest.raises(Exception):
        files.read_delimited(spark, f).collect()
    rows = files.read_delimited(spark, f, on_ragged="null").collect()
    assert [tuple(r) for r in rows] == [("1", "2"), ("3", None), ("1", "2")]
    with_header = files.read_delimited(spark, f, on_ragged="null", include_header=True).collect()
    assert tuple(with_header[0]) == ("a", "b")
    clash = _write(tmp_path / "c.csv", b"a,a,total_records\n1,x,p\n")
    assert files.read_delimited(spark, clash).columns == ["a_0", "a_1", "total_records"]


def test_csv_reader_and_paths(spark, tmp_path):
    f = _write(tmp_path / "q.csv", b'k,v\n1,"x,y"\n2,"say ""hi"""\n')
    assert [tuple(r) for r in files.read_csv(spark, f).collect()] == [("1", "x,y"), ("2", 'say "hi"')]
    assert files.readable_path("s3n://b/k.csv") == "s3a://b/k.csv"
    assert files.readable_path("s3a://b/k.csv") == "s3a://b/k.csv"


def test_uploaded_files_feed_the_jobs(spark, tmp_path):
    _write(tmp_path / "devices.csv", b"handle,device_id\nh_1,d_1\n-1,d_1\n")
    _write(tmp_path / "notes.txt", b"a b a\n")
    uploads, lines = files.read_uploaded_files(spark, str(tmp_path))
    prof = {r.column_name: r.n_distinct for r in profile_uploads(uploads, lines).collect()}
    assert prof == {"handle": 2, "device_id": 1}
    words = {r.word: r.cnt for r in count_upload_words(uploads, lines).collect()}
    assert words == {"a": 2, "b": 1}


def test_profile_file_modes(spark, tmp_path):
    from colcensus.operators.files import device_statistics, device_statistics_of_lines, profile_file

    folder = tmp_path / "dev"
    folder.mkdir()
    # Made-up devices file in two parts; the header comes from the first file by name.
    _write(folder / "1.csv", b"handle,device_id,device_type,device_os,country\n"
                             b"h_1,d_1,phone,os_1,c_1\nh_1,d_2,tablet,os_1,c_1\n")
    _write(folder / "2.csv", b"-1,d_3,phone,os_2,c_2\nh-10,d_4,phone,,c_2\nh_2,d_4,phone,os_2,c_1\n")
    prof = [(r.column_name, r.n_distinct, r.total_records) for r in
            profile_file(spark, str(folder)).orderBy("pos").collect()]
    assert prof == [("handle", 4, 5), ("device_id", 4, 5), ("device_type", 2, 5),
                    ("device_os", 3, 5), ("country", 2, 5)]
    with_header = {r.column_name: (r.n_distinct, r.total_records) for r in
                   profile_file(spark, str(folder), include_header=True).collect()}
    assert with_header["handle"] == (5, 6)
    ragged = _write(tmp_path / "r.csv", b"a,b\n1,2\n3\n")
    with pytest.raises(Exception):
        profile_file(spark, ragged).collect()
    assert {r.column_name: r.n_distinct for r in profile_file(spark, ragged, on_ragged="null").collect()} \
        == {"a": 2, "b": 2}
    rows = files.read_delimited(spark, str(folder))
    rep = device_statistics(rows, include_missing=True).collect()[0]
    assert (rep.total_records, rep.num_uniq_handles, rep.num_unique_deviceid, rep.num_unique_devicetypes,
            rep.num_unique_deviceos, rep.num_unique_dev_country, rep.num_missing_handles,
            rep.pct_missing) == (5, 3, 4, 2, 3, 2, 2, 40.0)
    published = device_statistics_of_lines(files.read_lines(spark, str(folder))).collect()[0]
    assert (published.total_records, published.num_uniq_handles, published.num_unique_deviceid) == (6, 4, 5)
