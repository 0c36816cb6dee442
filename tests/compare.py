"""Compare a Spark result with the same query run in DuckDB over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelrank.operators.sparse import BLOCK_BITS

TABLES = ("movies", "links", "ratings", "movie_details", "movie_credits", "sentence_vectors",
          "token_vectors", "pair_requests", "genre_synonyms", "stop_words")


def sparse(df: DataFrame) -> DataFrame:
    """Few rows (id, vec) with their arrays as sparse vectors, each place a block of its own."""
    rows = [(r[0], ([(place << BLOCK_BITS) + 1 for place in range(len(r.vec))], r.vec)) for r in df.collect()]
    return df.sparkSession.createDataFrame(rows, f"{df.columns[0]} long, vec struct<j:array<bigint>,v:array<double>>")


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return int(v.tz_convert("UTC").value // 1000 if v.tzinfo else v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)).total_seconds()
                   * 1_000_000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _sort_key(row):
    return tuple((x is None, round(x, 5) if isinstance(x, float) else (str(x) if x is not None else ""))
                 for x in row)


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, tol: float = 1e-6) -> int:
    """Assert equal row multisets (doubles within ``tol``); returns the row count."""
    got = spark_df.toPandas()
    want = run_duckdb(sql, tables_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = sorted(rows_of(got, cols), key=_sort_key)
    w = sorted(rows_of(want, cols), key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from DuckDB"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
