"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(data_dir, f)}')")
    return con.sql(sql).df()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (float, np.floating)):
        return (1, f"{float(v):.6g}")
    if isinstance(v, (list, np.ndarray)):
        return (2, str([_key(x) for x in v]))
    return (3, str(v))


def _norm(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or
                  (not isinstance(v, (list, np.ndarray)) and pd.isna(v)) else v
                  for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: [_key(v) for v in r])


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (float, int, np.number)) and isinstance(b, (float, int, np.number)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return bool(np.isclose(float(a), float(b), rtol=1e-6, atol=1e-9))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo") and hasattr(a, "year"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _norm(got), _norm(want)
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(got.columns, rg, rw):
            assert _same(a, b), f"row {i} column {c}: {a!r} != {b!r}"
