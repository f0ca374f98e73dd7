"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["person", "observation_period", "drug_era", "cohort", "study_cohort", "concept", "cdm_source"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def _key(v):
    if v is None:
        return (1, "", 0)
    if isinstance(v, (bool, int, float)):
        return (0, "number", float(v))
    return (0, type(v).__name__, v)


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-9) -> str | None:
    if [c.lower() for c in spark_pdf.columns] != [c.lower() for c in duck_pdf.columns]:
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a, b = rows(spark_pdf), rows(duck_pdf)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same(u, v, rel) for u, v in zip(x, y)):
            return f"first differing row: spark {x} vs duckdb {y}"
    return None




