"""Helpers to check a query against its reference SQL on DuckDB.

Used by the test suite; DuckDB runs in-process over the same Parquet files.
"""

from __future__ import annotations

import math

import pandas as pd

from orderlens.sources.raw import MARKETPLACE_TABLES, table_path


def duckdb_connection(data_dir: str):
    """An in-process DuckDB connection with one view per raw table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in (*MARKETPLACE_TABLES, "game_units"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _normalise(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    try:
        import numpy as np

        if isinstance(v, np.bool_):
            return bool(v)
        if isinstance(v, (np.integer, np.floating)):
            f = float(v)
            return None if math.isnan(f) else f
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two result frames as bags of rows, numbers within tolerance; returns (ok, message)."""
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g_rows = sorted(([_normalise(v) for v in r] for r in got.itertuples(index=False)), key=_key)
    w_rows = sorted(([_normalise(v) for v in r] for r in want.itertuples(index=False)), key=_key)
    for gr, wr in zip(g_rows, w_rows):
        for col, a, b in zip(got.columns, gr, wr):
            if a is None or b is None:
                if a is not b:
                    return False, f"{col}: {a!r} vs {b!r} in {gr} / {wr}"
            elif isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{col}: {a!r} vs {b!r} in {gr} / {wr}"
            elif a != b:
                return False, f"{col}: {a!r} vs {b!r} in {gr} / {wr}"
    return True, "ok"
