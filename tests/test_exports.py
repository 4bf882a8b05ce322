"""Export archives: hand-built zips for the edge cases, and a brute-force check over the sample archives."""

import csv
import datetime
import io
import os
import re
import zipfile

import duckdb
import pytest
from pyspark.errors import PythonException

from cinewire.plans import exports as E
from cinewire.sources.exports import split_fields
from cinewire.sources.tables import DATASET_FILES_SCHEMA

FLAGS0 = "|".join(["0"] * 19)


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def files_df(spark, archives):
    t = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, t, len(c), c) for p, c in archives], DATASET_FILES_SCHEMA)


@pytest.fixture()
def archive():
    users = "1|23|F|chef|00501\n2|30|M|writer|T8H1N\n\n3|x|M|writer|1\n4|40|M|writer\n".encode("latin-1")
    items = (f'1|Misérables, Les (1995)|01-Jan-1995||http://x|{FLAGS0}\n'
             f'2|"Say ""Hi"" | Bye (1990)"|||http://y|{FLAGS0}\r\n').encode("latin-1")
    data = b"1\t1\t5\t100\n2\t2\t\t\n\t1\t3\t5\n1\t2\t4\n"
    return make_zip({"ratings-export/u.user": users, "ratings-export/u.item": items,
                     "u.data": data, "ratings-export/README": b"readme"})


def test_split_fields():
    assert split_fields('a|"b|c"|""|"d""e"', "|") == ["a", "b|c", "", 'd"e']
    assert split_fields("a||", "|") == ["a", "", ""]
    assert split_fields('x"y|z', "|") == ['x"y', "z"]


def test_scans(spark, archive):
    files = files_df(spark, [("a.zip", archive)])
    users = sorted((r.line_no, r.user_id, r.age, r.zip_code) for r in E.scan_export_users(files).collect())
    assert users == [(1, 1, 23, "00501"), (2, 2, 30, "T8H1N")]
    movies = sorted((r.line_no, r.title, r.release_date, r.video_release_date)
                    for r in E.scan_export_movies(files).collect())
    assert movies == [(1, "Misérables, Les (1995)", "01-Jan-1995", None), (2, 'Say "Hi" | Bye (1990)', None, None)]
    ratings = sorted((r.line_no, r.user_id, r.rating, r.unix_timestamp) for r in E.scan_export_ratings(files).collect())
    assert ratings == [(1, 1, 5, 100), (2, 2, None, None)]
    rejects = sorted((r.member, r.line_no) for r in E.export_line_rejects(files).collect())
    assert rejects == [("u.data", 3), ("u.data", 4), ("u.user", 4), ("u.user", 5)]
    members = sorted((r.member, r.bytes) for r in E.export_members(files).collect())
    assert [m for m, _ in members] == ["ratings-export/README", "ratings-export/u.item",
                                       "ratings-export/u.user", "u.data"]


def test_load_is_replayable(spark, archive, scratch):
    files = files_df(spark, [("a.zip", archive)])
    out = os.path.join(scratch, "out")
    first = sorted(tuple(r) for r in E.load_rating_exports(spark, files, out).collect())
    again = sorted(tuple(r) for r in E.load_rating_exports(spark, files, out).collect())
    assert first == again == [("a.zip", "u.data", 2, 2), ("a.zip", "u.item", 2, 0), ("a.zip", "u.user", 2, 2)]
    assert spark.read.parquet(os.path.join(out, "ratings")).count() == 2


def test_corrected_archive_leaves_no_old_rows(spark, archive, scratch):
    out = os.path.join(scratch, "out")
    E.load_rating_exports(spark, files_df(spark, [("a.zip", archive), ("b.zip", archive)]), out)
    emptied = make_zip({"u.user": b"7|23|F|chef|00501\n", "u.item": b"", "u.data": b""})
    E.load_rating_exports(spark, files_df(spark, [("a.zip", emptied)]), out)

    def rows(name, *columns):
        return sorted(tuple(r) for r in E.read_loaded(spark, out, name).select("path", *columns).collect())

    assert rows("users", "user_id") == [("a.zip", 7), ("b.zip", 1), ("b.zip", 2)]
    for name, count in (("movies", 2), ("ratings", 2), ("rejects", 4)):
        assert rows(name) == [("b.zip",)] * count
        assert spark.read.parquet(os.path.join(out, name)).filter("path = 'a.zip'").count() == 1
    E.load_rating_exports(spark, files_df(spark, [("a.zip", archive)]), out)
    assert rows("users", "user_id") == [(p, u) for p in ("a.zip", "b.zip") for u in (1, 2)]


def test_corrupt_or_incomplete_archive_fails(spark, archive, scratch):
    bad = files_df(spark, [("a.zip", archive), ("bad.zip", b"not a zip")])
    with pytest.raises(Exception, match="not a readable zip"):
        E.load_rating_exports(spark, bad, os.path.join(scratch, "o1"))
    partial = files_df(spark, [("p.zip", make_zip({"u.user": b"1|2|M|x|y\n"}))])
    with pytest.raises(Exception, match="lacks"):
        E.load_rating_exports(spark, partial, os.path.join(scratch, "o2"))


def _brute_force(content: bytes):
    """Independent reading of one archive with the csv module."""
    seps = {"u.user": ("|", 5), "u.item": ("|", 24), "u.data": ("\t", 4)}
    ints = {"u.user": [0, 1], "u.item": [0] + list(range(5, 24)), "u.data": [0, 1, 2, 3]}
    ids = {"u.user": [0], "u.item": [0], "u.data": [0, 1]}
    good, bad = [], []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for name in zf.namelist():
            kind = name.rsplit("/", 1)[-1]
            if kind not in seps:
                continue
            sep, n = seps[kind]
            for no, line in enumerate(zf.read(name).decode("latin-1").split("\n"), start=1):
                line = line[:-1] if line.endswith("\r") else line
                if not line:
                    continue
                f = next(csv.reader([line], delimiter=sep, quotechar='"', strict=True))
                ok = (len(f) == n and all(f[i] != "" for i in ids[kind])
                      and all(f[i] == "" or re.fullmatch(r"[+-]?\d+", f[i]) for i in ints[kind]))
                (good if ok else bad).append((kind, no))
    return good, bad


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sample_archives_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = duckdb.connect().execute(f"SELECT path, content FROM '{folder}/dataset_files.parquet'").fetchall()
    want_good, want_bad = set(), set()
    for path, content in rows:
        g, b = _brute_force(content)
        want_good |= {(path, k, no) for k, no in g}
        want_bad |= {(path, k, no) for k, no in b}
    files = spark.read.parquet(f"{folder}/dataset_files.parquet")
    got_bad = {(r.path, r.member, r.line_no) for r in E.export_line_rejects(files).collect()}
    got_good = set()
    for kind, scan in [("u.user", E.scan_export_users), ("u.item", E.scan_export_movies),
                       ("u.data", E.scan_export_ratings)]:
        got_good |= {(r.path, kind, r.line_no) for r in scan(files).collect()}
    assert got_bad == want_bad
    assert got_good == want_good
