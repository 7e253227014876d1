"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("helpdesk_tickets", "ticket_export", "ticket_events", "ab_results", "program_units",
          "run_log", "agents", "issue_taxonomy")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, v if isinstance(v, int) else float(f"{v:.12g}"), ""))
        else:
            out.append((2, 0.0, repr(v)))
    return tuple(out)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare(spark_df, con, sql: str, sort_keys=None, rel=1e-9, abs_=1e-9, ordered=False):
    got_pdf = spark_df.toPandas()
    exp_pdf = con.execute(sql).df()
    cols = list(exp_pdf.columns)
    missing = [c for c in cols if c not in got_pdf.columns]
    assert not missing, f"missing columns {missing}; have {list(got_pdf.columns)}"
    got = rows_of(got_pdf, cols)
    exp = rows_of(exp_pdf, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        idx = [cols.index(k) for k in sort_keys] if sort_keys else list(range(len(cols)))
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        exp.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_), f"column {c}: got {a!r} expected {b!r}\nrow got {g}\nrow exp {e}"
    return len(got)
