"""Each job with a SQL statement of its result (segscope/sql) returns exactly that result."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from segscope import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
TABLES = (
    "profiles", "countries", "country_data", "feasibility", "feasibility_descriptions", "segment_catalog",
    "profile_docs", "saved_selections", "patch_requests",
)
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "priority_matrix")


def _key(sql: str) -> list[str]:
    for line in sql.splitlines():
        if line.startswith("-- Result key:"):
            return line.split(":", 1)[1].strip().split(",")
    raise AssertionError("statement has no result key")


def _same(a: pd.Series, b: pd.Series) -> np.ndarray:
    try:
        x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
        return (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=1e-9, atol=1e-9)
    except (TypeError, ValueError):
        return ((a.isna() & b.isna()) | (a.astype(str) == b.astype(str))).to_numpy()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_statement(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    want = con.execute(sql).df()
    got = getattr(jobs, name)(spark, d).toPandas()
    key = _key(sql)
    assert set(want.columns) <= set(got.columns)
    m = got.merge(want, on=key, how="outer", suffixes=("_got", "_want"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    for c in want.columns:
        if c not in key:
            assert _same(m[f"{c}_got"], m[f"{c}_want"]).all(), c
