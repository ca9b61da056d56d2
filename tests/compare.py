"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ticks", "ticker_frames", "pairs", "quote_store", "rate_rows"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None, rtol: float = 1e-9) -> None:
    """Same columns, same rows (as a multiset when ``keys`` is None), doubles within ``rtol``."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), (len(got), len(exp))
    order = keys or list(got.columns)
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(order, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float), b.astype(float)
            ok = np.isclose(a, b, rtol=rtol, atol=rtol, equal_nan=True) | (a.isna() & b.isna())
        else:
            ok = (a == b) | (a.isna() & b.isna())
        bad = np.where(~np.asarray(ok))[0]
        assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g. {a.iloc[bad[:3]].tolist()} vs {b.iloc[bad[:3]].tolist()}"
