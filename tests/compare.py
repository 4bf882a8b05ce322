"""Helpers to compare a Spark result with an expected table."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["users", "ratings", "movies", "dataset_files", "tickers", "news_sources",
          "web_pages", "article_feed", "sentiment_scores", "panel_ratings", "republished_articles"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 5) if isinstance(v, float) else str(v)))
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6,
                     ordered: bool = False) -> None:
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(ve, float) and va is not None:
                assert abs(float(va) - ve) <= tol * max(1.0, abs(ve)), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
