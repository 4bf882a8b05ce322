"""Expand landed rating-export archives into typed users, movies and ratings rows.

Each archive is a zip holding ``u.user`` and ``u.item`` (pipe separated) and
``u.data`` (tab separated), Latin-1 text with no header, possibly inside a
folder and next to unrelated members.  Spark has no zip reader, so archives
are opened on the executors with ``mapInPandas`` and their members are read
line by line (never whole) and streamed out in chunks, each line already split into fields (a field wholly
in double quotes may hold the separator; a doubled quote inside stands for
one quote).  Validation and typing are Spark expressions over those fields.

An archive that is not a readable zip fails the job.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinewire.functions.genres import GENRE_FLAGS

# Member kinds, their field separators and field counts.
MEMBER_KINDS = {"u.user": ("|", 5), "u.item": ("|", 24), "u.data": ("\t", 4)}
# Lines handed to Spark per Arrow batch.
LINES_PER_CHUNK = 20_000

USER_FIELDS = [("user_id", "long"), ("age", "int"), ("sex", "string"), ("occupation", "string"),
               ("zip_code", "string")]
MOVIE_FIELDS = ([("movie_id", "long"), ("title", "string"), ("release_date", "string"),
                 ("video_release_date", "string"), ("imdb_url", "string")]
                + [(g, "int") for g in GENRE_FLAGS])
RATING_FIELDS = [("user_id", "long"), ("movie_id", "long"), ("rating", "int"), ("unix_timestamp", "long")]
FIELDS_BY_KIND = {"u.user": USER_FIELDS, "u.item": MOVIE_FIELDS, "u.data": RATING_FIELDS}
ID_FIELDS = {"u.user": ["user_id"], "u.item": ["movie_id"], "u.data": ["user_id", "movie_id"]}

MEMBERS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("bytes", T.LongType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

_INTEGER = r"^[+-]?[0-9]+$"


def split_fields(line: str, sep: str) -> list[str]:
    """Split one line on ``sep``; a field wholly in double quotes may hold ``sep`` and doubled quotes."""
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, parts, closed = i + 1, [], -1
            while True:
                k = line.find('"', j)
                if k < 0:
                    break
                if k + 1 < n and line[k + 1] == '"':
                    parts.append(line[j:k + 1])
                    j = k + 2
                    continue
                closed = k
                parts.append(line[j:k])
                break
            if closed >= 0 and (closed + 1 == n or line[closed + 1] == sep):
                fields.append("".join(parts))
                i = closed + 1
            else:
                k = line.find(sep, i)
                end = n if k < 0 else k
                fields.append(line[i:end])
                i = end
        else:
            k = line.find(sep, i)
            end = n if k < 0 else k
            fields.append(line[i:end])
            i = end
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def _kind_of(name: str) -> str | None:
    base = name.rsplit("/", 1)[-1]
    return base if base in MEMBER_KINDS else None


def _open(path: str, content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as err:
        raise ValueError(f"export archive {path} is not a readable zip: {err}") from err


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with _open(path, content) as zf:
                for info in zf.infolist():
                    rows.append((path, info.filename, int(info.file_size)))
        yield pd.DataFrame(rows, columns=["path", "member", "bytes"])


def _lines(require_all: bool):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with _open(path, content) as zf:
                    chosen = [(i, _kind_of(i.filename)) for i in zf.infolist() if not i.is_dir()]
                    chosen = [(i, k) for i, k in chosen if k is not None]
                    if require_all:
                        missing = sorted(set(MEMBER_KINDS) - {k for _, k in chosen})
                        if missing:
                            raise ValueError(f"export archive {path} lacks {', '.join(missing)}")
                    for info, kind in chosen:
                        sep = MEMBER_KINDS[kind][0]
                        chunk = [(path, kind, 0, None, None)]
                        with io.TextIOWrapper(zf.open(info), encoding="latin-1", newline="\n") as text:
                            for no, raw in enumerate(text, start=1):
                                line = raw[:-1] if raw.endswith("\n") else raw
                                line = line[:-1] if line.endswith("\r") else line
                                if line == "":
                                    continue
                                chunk.append((path, kind, no, line, split_fields(line, sep)))
                                if len(chunk) >= LINES_PER_CHUNK:
                                    yield pd.DataFrame(chunk, columns=LINES_SCHEMA.fieldNames())
                                    chunk = []
                        if chunk:
                            yield pd.DataFrame(chunk, columns=LINES_SCHEMA.fieldNames())
    return expand


def export_members(dataset_files: DataFrame) -> DataFrame:
    """Every stored member of every archive with its uncompressed size."""
    return dataset_files.select("path", "content").mapInPandas(_members, MEMBERS_SCHEMA)


def export_lines(dataset_files: DataFrame, require_all: bool = False) -> DataFrame:
    """Non-empty lines of the u.user, u.item and u.data members, split into fields.

    Each member also yields one marker row with ``line_no`` 0 and a null
    line, so members without lines are still seen.  With ``require_all`` an
    archive missing one of the three members fails the job.
    """
    return dataset_files.select("path", "content").mapInPandas(_lines(require_all), LINES_SCHEMA)


def _field(i: int) -> Column:
    v = F.get(F.col("fields"), i)
    return F.when(v != "", v)


def _valid(kind: str) -> Column:
    spec = FIELDS_BY_KIND[kind]
    ok = (F.col("member") == kind) & F.col("fields").isNotNull() & (F.size("fields") == len(spec))
    for i, (name, typ) in enumerate(spec):
        v = _field(i)
        if name in ID_FIELDS[kind]:
            ok = ok & v.isNotNull()
        if typ in ("int", "long"):
            ok = ok & (v.isNull() | (v.rlike(_INTEGER) & v.try_cast(typ).isNotNull()))
    return ok


def is_valid(kind_col: str = "member") -> Column:
    """Whether a line row is a valid record of its member kind."""
    return F.coalesce(_valid("u.user") | _valid("u.item") | _valid("u.data"), F.lit(False))


def typed_records(lines: DataFrame, kind: str) -> DataFrame:
    """Valid lines of one member kind as typed rows: path, line_no, then the record fields."""
    spec = FIELDS_BY_KIND[kind]
    rows = lines.filter((F.col("line_no") > 0) & _valid(kind))
    return rows.select("path", "line_no",
                       *[_field(i).cast(typ).alias(name) for i, (name, typ) in enumerate(spec)])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-empty member lines that are not valid records: path, member, line_no, line."""
    return (lines.filter((F.col("line_no") > 0) & ~is_valid())
            .select("path", "member", "line_no", "line"))


def member_counts(lines: DataFrame) -> DataFrame:
    """Per archive and member kind present: valid and rejected line counts."""
    real = F.col("line_no") > 0
    ok = is_valid()
    return lines.groupBy("path", "member").agg(
        F.count(F.when(real & ok, 1)).alias("rows_loaded"),
        F.count(F.when(real & ~ok, 1)).alias("rows_rejected"))
