"""Result comparison between a Spark query and its DuckDB reference statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

LANDED_TABLES = ("plant_catalogue", "unit_readings", "market_series", "feed_messages", "station_census",
                 "publish_marks")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
    return list(df.columns), rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.sql(sql).df()
    return list(pdf.columns), rows(pdf)


def diff(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> list[str]:
    """Differences between two sorted row lists, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    msgs = []
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            msgs.append(f"row {i}: width {len(x)} != {len(y)}")
            continue
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    msgs.append(f"row {i} col {j}: {u} != {v}")
            elif u != v:
                msgs.append(f"row {i} col {j}: {u!r} != {v!r}")
        if len(msgs) > 5:
            break
    return msgs
