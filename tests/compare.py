"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[ns]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[ns]")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None,
                rtol: float = 1e-6, atol: float = 1e-9) -> None:
    cols = cols or list(expected.columns)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _normalise(actual, cols), _normalise(expected, cols)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at {np.argmin(ok)}: {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
        else:
            xs, ys = x.astype(object).where(x.notna(), None), y.astype(object).where(y.notna(), None)
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {bad[:3]}"
