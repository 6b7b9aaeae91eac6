"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "raw_plan_county", "raw_benefit", "raw_benefit_prior", "raw_geography", "raw_star_summary",
    "insurer_keywords", "tweets", "tweet_sentiment_labels", "customer", "orders",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 12) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((v is None, str(round(v, 2)) if isinstance(v, float) else str(v)) for v in row)


def same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """Equal rows (as a list or as a multiset), floats within ``rel``."""
    a, e = normalise(actual, 12), normalise(expected, 12)
    if len(a) != len(e):
        ca, ce = Counter(a), Counter(e)
        extra = list((ca - ce).elements())[:3]
        missing = list((ce - ca).elements())[:3]
        return False, f"{len(a)} vs {len(e)} rows; extra {extra}; missing {missing}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y, rel):
            if not ordered and Counter(normalise(actual, 6)) == Counter(normalise(expected, 6)):
                return True, ""
            return False, f"row {i}: {x} != {y}"
    return True, ""
