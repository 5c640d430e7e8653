"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from meritgrid.sources.tables import TABLES


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), 6) + 0.0
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns):
    return normalise(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(sql: str, data_dir: str, columns):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return normalise(tuple(r[i] for i in idx) for r in rel.fetchall())


def diff(left, right, limit=5):
    """Rows only in ``left`` and rows only in ``right`` (multiset difference), a few of each."""
    from collections import Counter
    a, b = Counter(left), Counter(right)
    return list((a - b).elements())[:limit], list((b - a).elements())[:limit]
