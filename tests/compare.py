"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW = ["users", "daily_activity", "subscriptions", "campaigns", "support_tickets", "ground_truth"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:030.10f}")
                 for v in row)


def same_rows(left: pd.DataFrame, right: pd.DataFrame, columns: list[str] | None = None,
              key: list[str] | None = None, rel: float = 1e-6, abs_tol: float = 1e-9) -> tuple[bool, str]:
    columns = columns or list(left.columns)
    missing = [c for c in columns if c not in right.columns]
    if missing:
        return False, f"missing columns {missing}"
    if key:
        idx = [columns.index(k) for k in key]

        def by_key(row):
            return _sort_key(tuple(row[i] for i in idx))
    else:
        by_key = _sort_key
    a, b = sorted(rows_of(left, columns), key=by_key), sorted(rows_of(right, columns), key=by_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if x is None or y is None:
                if x is not y:
                    return False, f"{c}: {ra} vs {rb}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{c}: {ra} vs {rb}"
            elif str(x) != str(y):
                return False, f"{c}: {ra} vs {rb}"
    return True, ""


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
