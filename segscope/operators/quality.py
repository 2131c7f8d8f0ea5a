"""Data quality: document validation, table constraints, reconciliation, counts.

Every check returns a violations DataFrame and collects all failures before
any verdict. Violation rows share the columns
``table_name, record_key, field, rule, expected, actual``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import CONCENTRATIONS, PROJECT_TYPES, RATING_INPUTS, strip_yml
from segscope.sources.documents import RATING_PATHS, at, is_number

VIOLATION_COLUMNS = ("table_name", "record_key", "field", "rule", "expected", "actual")


def _v(field: Column | str, rule: str, expected: str, actual: Column) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    return F.struct(f.alias("field"), F.lit(rule).alias("rule"), F.lit(expected).alias("expected"), actual.cast("string").alias("actual"))


def _variant_text(x: Column) -> Column:
    """A document value as text: strings bare, everything else as JSON."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))


def _range_check(path: Column | str, x: Column, lo, hi, rule: str, expected: str) -> Column:
    present = x.isNotNull() & (F.schema_of_variant(x) != "VOID")
    val = F.try_variant_get(x, "$", "double")
    bad = present & (~is_number(x) | (val < F.lit(lo)) | ((val > F.lit(hi)) if hi is not None else F.lit(False)))
    return F.when(bad, _v(path, rule, expected, _variant_text(x)))


def validate_documents(parsed: DataFrame, codes: list[str]) -> DataFrame:
    """Rule violations of the listed documents (``parsed`` from ``parse_documents``).

    A missing or unparseable document gives one row with field ``*``.
    """
    bad_doc = parsed.where(F.col("status") != "ok").select(
        F.lit("document").alias("table_name"),
        F.col("file_name").alias("record_key"),
        F.lit("*").alias("field"),
        F.col("status").alias("rule"),
        F.lit("parseable mapping").alias("expected"),
        F.lit(None).cast("string").alias("actual"),
    )
    d = parsed.where(F.col("status") == "ok")
    doc_id = F.try_variant_get(F.col("v"), "$.id", "string")
    name = F.try_variant_get(F.col("v"), "$.display_name", "string")
    checks = [
        F.when(~doc_id.eqNullSafe(F.col("file_id")), _v("id", "id_matches_file", F.col("file_id"), doc_id)),
        F.when(F.coalesce(name, F.lit("")) == "", _v("display_name", "required", "non-empty", name)),
    ]
    for c in codes:
        base = f"market_analysis.by_country.{c}"
        country = at(base)
        missing = country.isNull() | (F.schema_of_variant(country) == "VOID")
        checks.append(F.when(missing, _v(base, "country_required", c, F.lit(None))))
        for sub in ("implementation.addressable_pct", "subscription.addressable_pct"):
            checks.append(F.when(~missing, _range_check(f"{base}.{sub}", at(f"{base}.{sub}"), 0, 100, "pct_range", "0..100")))
        for sub in ("implementation.avg_ticket_usd", "subscription.arpu_monthly_usd", "sites.nominal"):
            checks.append(F.when(~missing, _range_check(f"{base}.{sub}", at(f"{base}.{sub}"), 0, None, "non_negative", ">= 0")))
    for _, path in RATING_PATHS:
        checks.append(_range_check(path, at(path), 1, 10, "rating_range", "1..10"))
    bms = "market_analysis.bms_penetration.value"
    checks.append(_range_check(bms, at(bms), 1, 10, "rating_range", "1..10"))
    rows = d.select(F.col("file_name").alias("record_key"), F.explode(F.array_compact(F.array(*checks))).alias("x"))
    found = rows.select(
        F.lit("document").alias("table_name"), "record_key", "x.field", "x.rule", "x.expected", "x.actual"
    )
    return found.unionByName(bad_doc)


def check_constraints(profiles: DataFrame, cells: DataFrame, ratings: DataFrame, codes: list[str]) -> DataFrame:
    """Key, reference, enum and range violations of the raw model tables."""
    ids = profiles.select(F.col("id").alias("profile_id"))

    def dup(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        # one row per extra copy of the key
        g = g.select("*", F.explode(F.sequence(F.lit(2), F.col("n"))).alias("_i"))
        return g.select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.col(k) for k in keys]).alias("record_key"),
            F.lit("|".join(keys)).alias("field"),
            F.lit("unique_key").alias("rule"),
            F.lit("1").alias("expected"),
            F.col("n").cast("string").alias("actual"),
        )

    def row_checks(df: DataFrame, table: str, checks: list[Column]) -> DataFrame:
        x = df.select(F.col("id").alias("record_key"), F.explode(F.array_compact(F.array(*checks))).alias("x"))
        return x.select(F.lit(table).alias("table_name"), "record_key", "x.field", "x.rule", "x.expected", "x.actual")

    def orphan(df: DataFrame, table: str) -> DataFrame:
        o = df.join(ids, "profile_id", "left_anti")
        return o.select(
            F.lit(table).alias("table_name"),
            F.col("id").alias("record_key"),
            F.lit("profile_id").alias("field"),
            F.lit("foreign_key").alias("rule"),
            F.lit("profiles.id").alias("expected"),
            F.col("profile_id").alias("actual"),
        )

    code_set = ",".join(codes)

    def rating_range(c):
        return F.when((F.col(c) < 1) | (F.col(c) > 7), _v(c, "rating_range", "1..7", F.col(c)))

    cell_checks = [
        F.when(~F.col("country_code").isin(codes), _v("country_code", "country_enum", code_set, F.col("country_code"))),
        F.when(
            F.col("market_concentration_value").isNotNull() & ~F.col("market_concentration_value").isin(*CONCENTRATIONS),
            _v("market_concentration_value", "concentration_enum", ",".join(CONCENTRATIONS), F.col("market_concentration_value")),
        ),
        rating_range("bms_penetration_value"),
    ]
    rating_checks = [
        F.when(~F.col("country_code").isin(codes), _v("country_code", "country_enum", code_set, F.col("country_code"))),
        F.when(~F.col("project_type").isin(*PROJECT_TYPES), _v("project_type", "project_type_enum", ",".join(PROJECT_TYPES), F.col("project_type"))),
        *[rating_range(k) for k in RATING_INPUTS],
    ]
    out = dup(cells, "country_data", ["profile_id", "country_code"])
    out = out.unionByName(dup(ratings, "feasibility", ["profile_id", "country_code", "project_type"]))
    out = out.unionByName(orphan(cells, "country_data")).unionByName(orphan(ratings, "feasibility"))
    out = out.unionByName(row_checks(cells, "country_data", cell_checks))
    out = out.unionByName(row_checks(ratings, "feasibility", rating_checks))
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several tables as one result (one aggregate per table, unioned)."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        out = c if out is None else out.unionByName(c)
    return out


def reconcile_counts(profile_docs: DataFrame, tables: dict[str, DataFrame], n_countries: int) -> DataFrame:
    """Expected sizes from the manifest (n profiles, c·n cells, 2·c·n ratings) against actual counts."""
    n = profile_docs.where(F.col("listed_pos").isNotNull()).agg(F.count(F.lit(1)).alias("_n"))
    factors = {"profiles": 1, "country_data": n_countries, "feasibility": 2 * n_countries}
    counts = table_counts({k: tables[k] for k in factors})
    f = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(v))])
    j = counts.crossJoin(F.broadcast(n))
    exp = (F.col("_n") * f[F.col("table_name")]).cast("bigint")
    return j.select("table_name", exp.alias("expected"), F.col("n").alias("actual"), (exp == F.col("n")).alias("ok"))


def key_set_diff(profile_docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids listed but absent from profiles (missing) and present but unlisted (unlisted)."""
    listed = profile_docs.where(F.col("listed_pos").isNotNull()).select(strip_yml("file_name").alias("id")).distinct()
    have = profiles.select("id").distinct()
    missing = listed.join(have, "id", "left_anti").withColumn("side", F.lit("missing"))
    unlisted = have.join(listed, "id", "left_anti").withColumn("side", F.lit("unlisted"))
    return missing.unionByName(unlisted)


def _num_text(c: Column) -> Column:
    """Canonical text of a number: no trailing zeros after the point."""
    s = c.cast("decimal(38,6)").cast("string")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", ""))


def reconcile_fields(docs: DataFrame, profiles: DataFrame, country_data: DataFrame) -> DataFrame:
    """Field-level drift between parsed documents and the tables, both directions.

    Two nulls match; one null does not; numbers match when they differ by
    less than 0.01; text compares exactly. Rows with field ``*`` mark a
    profile or cell present on one side only. Every copy of a repeated cell is
    compared.
    """
    from segscope.sources.documents import shred_cells, text

    dp = docs.select(
        text("id").alias("id"),
        text("display_name").alias("display_name"),
        F.when(text("kp_segment_id") != "", text("kp_segment_id")).alias("kp_segment_id"),
        F.try_variant_get(F.col("v"), "$.preliminary", "string").alias("preliminary"),
    )
    tp = profiles.select(
        "id",
        "display_name",
        F.when(F.col("kp_segment_id") != "", F.col("kp_segment_id")).alias("kp_segment_id"),
        F.col("preliminary").cast("string").alias("preliminary"),
    )
    d_marked = dp.withColumn("_d", F.lit(True))
    t_marked = tp.withColumn("_t", F.lit(True))
    j = d_marked.alias("d").join(t_marked.alias("t"), "id", "full_outer")

    def text_diff(f: str) -> Column:
        a, b = F.col(f"d.{f}"), F.col(f"t.{f}")
        return F.when(~a.eqNullSafe(b), F.struct(F.lit(f).alias("field"), a.alias("expected"), b.alias("actual")))

    prof_rows = j.where(F.col("_d") & F.col("_t")).select(
        F.col("id").alias("record_key"),
        F.explode(F.array_compact(F.array(*[text_diff(f) for f in ("display_name", "kp_segment_id", "preliminary")]))).alias("x"),
    ).select(F.lit("profiles").alias("table_name"), "record_key", "x.field", "x.expected", "x.actual")
    prof_one_side = j.where(F.col("_d").isNull() | F.col("_t").isNull()).select(
        F.lit("profiles").alias("table_name"),
        F.col("id").alias("record_key"),
        F.lit("*").alias("field"),
        F.when(F.col("_d"), F.lit("document")).alias("expected"),
        F.when(F.col("_t"), F.lit("table")).alias("actual"),
    )

    fields = (
        "sites_low",
        "sites_high",
        "sites_nominal",
        "impl_addressable_pct",
        "sub_addressable_pct",
        "impl_avg_ticket_usd",
        "sub_arpu_monthly_usd",
    )
    dc = shred_cells(docs, as_written=True).withColumn("_d", F.lit(True))
    tc = country_data.select("profile_id", "country_code", *[F.col(f).cast("decimal(38,6)").alias(f) for f in fields]).withColumn("_t", F.lit(True))
    cj = dc.alias("d").join(tc.alias("t"), ["profile_id", "country_code"], "full_outer")

    def num_diff(f: str) -> Column:
        written, b = F.col(f"d.{f}"), F.col(f"t.{f}")
        a = written.try_cast("decimal(38,6)")
        same = (written.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) < F.lit(0.01), F.lit(False))
        return F.when(~same, F.struct(F.lit(f).alias("field"), F.coalesce(_num_text(a), written).alias("expected"), _num_text(b).alias("actual")))

    key = F.concat_ws("|", "profile_id", "country_code")
    cell_rows = cj.where(F.col("_d") & F.col("_t")).select(
        key.alias("record_key"), F.explode(F.array_compact(F.array(*[num_diff(f) for f in fields]))).alias("x")
    ).select(F.lit("country_data").alias("table_name"), "record_key", "x.field", "x.expected", "x.actual")
    cell_one_side = (
        cj.where(F.col("_d").isNull() | F.col("_t").isNull())
        .select(
            F.lit("country_data").alias("table_name"),
            key.alias("record_key"),
            F.lit("*").alias("field"),
            F.when(F.col("_d"), F.lit("document")).alias("expected"),
            F.when(F.col("_t"), F.lit("table")).alias("actual"),
        )
    )
    return prof_rows.unionByName(prof_one_side).unionByName(cell_rows).unionByName(cell_one_side)


def data_quality_summary(documents: DataFrame, constraints: DataFrame, reconcile: DataFrame) -> DataFrame:
    """Violation counts per (source, table_name, rule)."""
    u = (
        documents.select(F.lit("documents").alias("source"), "table_name", "rule")
        .unionByName(constraints.select(F.lit("constraints").alias("source"), "table_name", "rule"))
        .unionByName(reconcile.select(F.lit("reconcile").alias("source"), "table_name", F.lit("drift").alias("rule")))
    )
    return u.groupBy("source", "table_name", "rule").agg(F.count(F.lit(1)).alias("n"))
