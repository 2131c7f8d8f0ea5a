"""Small, size-checked dimensions that become literals in a plan.

Country codes (at most a few hundred ISO codes) and scenario parameter sets are
configuration, not facts. Reading them once into the driver lets Catalyst fold
them into expressions and push ``IN`` filters into the Parquet scan, instead of
joining every fact row to a dimension. The size check turns an unexpectedly
large dimension into a clear error rather than a silent driver blow-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COUNTRIES = 1000


class DimensionTooLarge(ValueError):
    pass


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect ``df`` only if it has at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DimensionTooLarge(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def country_codes(countries: DataFrame, limit: int = MAX_COUNTRIES) -> list[str]:
    """Country codes in display order (``ord``), distinct, as Python strings."""
    rows = bounded_rows(
        countries.select("code", "ord").where(F.col("code").isNotNull()).distinct(),
        limit,
        "countries",
    )
    seen: list[str] = []
    for r in sorted(rows, key=lambda r: (r["ord"] if r["ord"] is not None else 1 << 62, r["code"])):
        if r["code"] not in seen:
            seen.append(r["code"])
    return seen


def countries_frame(spark, codes: list[str]) -> DataFrame:
    """A tiny (code, ord) frame for the given codes, used for display ordering."""
    return spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, ord int")
