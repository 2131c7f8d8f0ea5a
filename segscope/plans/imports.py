"""The write path: import documents, load the model, reload it, export documents.

Writers replace whole tables (``mode("overwrite")``) so every job is an
idempotent full reload; readers take explicit schemas from what was written.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.expressions import RATING_INPUTS
from segscope.operators.edits import FIELDS
from segscope.operators.reshape import backfill_attributes, fan_out_ratings, insert_missing, rescale_ratings, rubric_seed
from segscope.operators.quality import validate_documents
from segscope.session import materialize
from segscope.sources.documents import (
    document_profiles,
    legacy_ratings,
    parse_documents,
    profile_attributes,
    shred_cells,
)
from segscope.sources.tables import MODEL_TABLES, table_path

AUDIT_SCHEMA = (
    "id string, table_name string, record_id string, field_name string, old_value string, "
    "new_value string, changed_by string, changed_at timestamp"
)


def stable_uuid(*cols) -> F.Column:
    """A repeatable UUID-shaped id from key columns (md5 of the joined key)."""
    h = F.md5(F.concat_ws("|", *cols))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def empty_audit_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], AUDIT_SCHEMA)


def documents_to_tables(profile_docs: DataFrame, codes: list[str], as_of: str) -> dict[str, DataFrame]:
    """Current-shape tables built from the listed documents that pass validation.

    The violations are written once, as each of the tables leaves out the documents that have any.
    """
    parsed = parse_documents(profile_docs)
    violations = materialize(validate_documents(parsed, codes), "violations")
    passing = parsed.where(F.col("status") == "ok").join(
        violations.select(F.col("record_key").alias("file_name")).distinct(), "file_name", "left_anti"
    )
    stamp = F.lit(as_of).cast("timestamp")
    profiles = document_profiles(passing).select(
        "id", "ord", F.coalesce("display_name", F.lit("")).alias("display_name"), "kp_segment_id", "preliminary",
        "pain_points", stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    attrs = rescale_ratings(
        profile_attributes(passing).withColumn("bms_penetration_value", F.col("bms_penetration_legacy")),
        ["bms_penetration_value"],
    ).drop("bms_penetration_legacy")
    cells = shred_cells(passing)
    cells = cells.select(
        stable_uuid("profile_id", "country_code").alias("id"),
        "*",
        *[F.lit(None).cast(t).alias(c) for c, t in _CELL_EXTRA],
        stamp.alias("updated_at"),
    )
    cells = backfill_attributes(cells, attrs)
    legacy = legacy_ratings(passing, "double")
    ratings = rescale_ratings(fan_out_ratings(legacy, codes))
    ratings = ratings.select(
        stable_uuid("profile_id", "country_code", "project_type").alias("id"),
        "profile_id", "country_code", "project_type", *RATING_INPUTS, stamp.alias("updated_at"),
    )
    return {
        "parsed": parsed,
        "violations": violations,
        "profiles": profiles,
        "country_data": cells,
        "feasibility": ratings,
    }


_CELL_EXTRA = (
    ("sites_rationale", "string"),
    ("impl_adjusted_impact_usd", "decimal(15,2)"),
    ("sub_adjusted_impact_usd", "decimal(15,2)"),
    ("impl_additional_assumptions", "string"),
    ("sub_additional_assumptions", "string"),
    ("typical_site_sqft_low", "int"),
    ("typical_site_sqft_high", "int"),
    ("typical_site_sqft_nominal", "int"),
    ("market_concentration_value", "string"),
    ("market_concentration_rationale", "string"),
    ("market_concentration_source", "string"),
    ("bms_penetration_value", "decimal(3,1)"),
    ("bms_penetration_rationale", "string"),
    ("bms_penetration_source", "string"),
    ("brands_range_low", "int"),
    ("brands_range_high", "int"),
    ("brands_range_rationale", "string"),
    ("brands_range_source", "string"),
)


def import_profile_documents(
    spark: SparkSession,
    profile_docs: DataFrame,
    codes: list[str],
    feasibility_descriptions: DataFrame,
    dest: str,
    as_of: str,
) -> DataFrame:
    """Validate, flatten and load the listed documents into ``dest``, replacing all rows.

    Writes profiles, country_data (attributes backfilled from the document's
    profile level), feasibility (legacy ratings copied to every country and
    project type, rescaled to 1..7), the rubric with missing rows seeded, an
    empty audit log, the quarantined violations and the missing/unparseable
    files. Returns the written feasibility table.
    """
    t = documents_to_tables(profile_docs, codes, as_of)
    _write(t["violations"], f"{dest}/quarantine")
    _write(t["parsed"].where(F.col("status") != "ok").select("file_name", "ord", "status"), f"{dest}/import_errors")
    _write(t["profiles"], f"{dest}/profiles")
    _write(t["country_data"], f"{dest}/country_data")
    _write(t["feasibility"], f"{dest}/feasibility")
    rub = feasibility_descriptions.select("input_name", "project_type", "description", "updated_at")
    seed = rubric_seed(spark).withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    _write(insert_missing(rub, seed, ["input_name", "project_type"]), f"{dest}/feasibility_descriptions")
    _write(empty_audit_log(spark), f"{dest}/audit_log")
    return spark.read.parquet(f"{dest}/feasibility").select(
        "profile_id", "country_code", "project_type", *RATING_INPUTS
    )


# Types of the columns that aren't edited; those of the others are in FIELDS.
KEY_TYPES = {
    "profiles": {"id": "string", "ord": "bigint", "created_at": "timestamp", "updated_at": "timestamp"},
    "country_data": {"id": "string", "profile_id": "string", "country_code": "string", "updated_at": "timestamp"},
    "feasibility": {"id": "string", "profile_id": "string", "country_code": "string", "project_type": "string", "updated_at": "timestamp"},
    "feasibility_descriptions": {"input_name": "string", "project_type": "string", "updated_at": "timestamp"},
}


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One model table, after comparing the types in every part file with the fixed ones."""
    # merging the schemas opens the footer of each part file, in parallel on the executors
    df = spark.read.option("mergeSchema", True).parquet(table_path(tables_dir, name))
    types = KEY_TYPES[name] | {target: kind for table, _, target, _, kind in FIELDS if table == name}
    found = dict(df.dtypes)
    wrong = [f"{c} is {found.get(c, 'missing')}, not {t}" for c, t in types.items() if found.get(c) != t]
    if wrong:
        raise ValueError(f"{name}: {'; '.join(wrong)}")
    return df


def load_model(spark: SparkSession, tables_dir: str, profile_docs: DataFrame, codes: list[str], as_of: str) -> tuple[dict, str, str | None]:
    """The four model tables, scanned from ``tables_dir`` with fixed types; if any table or part
    of one is missing, broken or of other types, the whole model comes from the documents
    instead. Returns (tables, source, error)."""
    try:
        return {n: scan_table(spark, tables_dir, n) for n in MODEL_TABLES}, "tables", None
    except (PySparkException, Py4JJavaError, ValueError) as e:
        d = documents_to_tables(profile_docs, codes, as_of)
        seed = rubric_seed(spark).withColumn("updated_at", F.lit(as_of).cast("timestamp"))
        t = {
            "profiles": d["profiles"],
            "country_data": d["country_data"],
            "feasibility": d["feasibility"],
            "feasibility_descriptions": seed,
        }
        return t, "documents", str(e).splitlines()[0]


def overwrite_model(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write each table to ``dest`` replacing earlier contents, empty the audit log, and
    return the row count of each written table as read back."""
    out = None
    for name, df in tables.items():
        _write(df, f"{dest}/{name}")
    _write(empty_audit_log(spark), f"{dest}/audit_log")
    for name in tables:
        c = spark.read.parquet(f"{dest}/{name}").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        out = c if out is None else out.unionByName(c)
    return out


def _section_status(*cols) -> F.Column:
    present = None
    for c in cols:
        p = c.isNotNull()
        present = p if present is None else (present & p)
    return F.when(present, F.lit("researched")).otherwise(F.lit("preliminary"))


# Market attributes that a document states once, by section: its keys and the cell columns behind them.
ATTRIBUTE_SECTIONS = {
    "brands_range": {"low": "brands_range_low", "high": "brands_range_high", "rationale": "brands_range_rationale", "source": "brands_range_source"},
    "typical_site_sqft": {"low": "typical_site_sqft_low", "high": "typical_site_sqft_high", "nominal": "typical_site_sqft_nominal"},
    "market_concentration": {"value": "market_concentration_value", "rationale": "market_concentration_rationale", "source": "market_concentration_source"},
    "bms_penetration": {"value": "bms_penetration_value", "rationale": "bms_penetration_rationale", "source": "bms_penetration_source"},
}


def _legacy_scale(x: F.Column) -> F.Column:
    """A 1..7 rating on the documents' 1..10 scale, with the fraction that leads back to it."""
    return (x.cast("double") - 1) / 6 * 9 + 1


def _attributes(cells: DataFrame) -> DataFrame:
    """Per profile, each section's attributes from the newest cell that has any of them."""
    newest = F.struct("updated_at", "id")
    sections = []
    for name, keys in ATTRIBUTE_SECTIONS.items():
        value = F.struct(*[(_legacy_scale(F.col(c)) if c == "bms_penetration_value" else F.col(c)).alias(k) for k, c in keys.items()])
        stated = F.coalesce(*[F.col(c).cast("string") for c in keys.values()]).isNotNull()
        sections.append(F.max_by(value, F.when(stated, newest)).alias(name))
    return cells.groupBy("profile_id").agg(*sections)


def _legacy_ratings(ratings: DataFrame) -> DataFrame:
    """Per profile, the means of its ratings over countries and project types, as a document nests them."""
    mean = {k: _legacy_scale(F.sum(k).cast("double") / F.count(k)).alias(k) for k in RATING_INPUTS}
    g = ratings.groupBy("profile_id").agg(*mean.values())
    capacity = F.struct(*[k for k in RATING_INPUTS if k != "need_perception"]).alias("delivery_capacity")
    return g.select("profile_id", F.struct("need_perception", capacity).alias("feasibility_inputs"))


def legacy_documents(profiles: DataFrame, cells: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """One legacy-shape nested document per profile, stamped preliminary, with a
    researched/preliminary status per section.

    With ``ratings``, ``cells`` has the market attributes too, and documents hold
    both. They state them once per profile, so values that differ between
    countries are reduced: ratings to their mean, attributes to the newest.
    """
    numbers = {
        "sites": {"low": "sites_low", "high": "sites_high", "nominal": "sites_nominal", "rationale": "sites_rationale"},
        "implementation": {"addressable_pct": "impl_addressable_pct", "avg_ticket_usd": "impl_avg_ticket_usd"},
        "subscription": {"addressable_pct": "sub_addressable_pct", "arpu_monthly_usd": "sub_arpu_monthly_usd"},
    }
    block = F.struct(*[F.struct(*[F.col(c).alias(k) for k, c in keys.items()]).alias(part) for part, keys in numbers.items()])
    status = F.array(*[
        F.struct(F.concat(F.lit("by_country."), F.col("country_code"), F.lit(f".{part}")), _section_status(*[F.col(c) for k, c in keys.items() if k != "rationale"]))
        for part, keys in numbers.items()
    ])
    j = profiles.select(F.col("id").alias("profile_id"), "id", "display_name", "kp_segment_id", "pain_points").join(
        cells.groupBy("profile_id").agg(
            F.map_from_entries(F.collect_list(F.struct("country_code", block))).alias("by_country"), F.flatten(F.collect_list(status)).alias("_status")
        ), "profile_id", "left",
    )
    sections = []
    if ratings is not None:
        j = j.join(_attributes(cells), "profile_id", "left").join(_legacy_ratings(ratings), "profile_id", "left")
        sections = [*ATTRIBUTE_SECTIONS, "feasibility_inputs"]
    stated = [F.struct(F.lit(s), _section_status(F.col(s))) for s in sections]
    entries = F.concat(F.coalesce("_status", F.array().cast("array<struct<col1:string,col2:string>>")), F.array(*stated).cast("array<struct<col1:string,col2:string>>"))
    return j.select(
        "id",
        "display_name",
        F.coalesce(F.col("kp_segment_id"), F.lit("")).alias("kp_segment_id"),
        F.lit(True).alias("preliminary"),
        F.struct("pain_points", "by_country", *sections, F.map_from_entries(entries).alias("validation_status")).alias("market_analysis"),
    )


def export_documents(profiles: DataFrame, cells: DataFrame, ratings: DataFrame, dest: str) -> DataFrame:
    """Write one legacy-shape JSON document per profile (JSON Lines) and return them as written."""
    docs = legacy_documents(profiles, cells, ratings)
    docs.write.mode("overwrite").json(dest)
    spark = profiles.sparkSession
    return spark.read.schema(docs.schema).json(dest)


def estimated_documents(estimates: DataFrame) -> DataFrame:
    """Legacy-shape documents (preliminary) from extrapolated cells, one per profile.

    Of repeated estimates for a profile and country, the one with the most sites is used.
    """
    cells = estimates.select(
        "profile_id",
        "country_code",
        F.col("sites_low"),
        F.col("sites_high"),
        F.col("sites_nominal"),
        F.lit(None).cast("string").alias("sites_rationale"),
        "impl_addressable_pct",
        "impl_avg_ticket_usd",
        "sub_addressable_pct",
        "sub_arpu_monthly_usd",
    )
    keys = ["profile_id", "country_code"]
    values = [c for c in cells.columns if c not in keys]
    cells = cells.groupBy(*keys).agg(F.max(F.struct("sites_nominal", *[c for c in values if c != "sites_nominal"])).alias("best")).select(*keys, *[F.col(f"best.{c}") for c in values])
    profiles = cells.select(
        F.col("profile_id").alias("id"),
        F.col("profile_id").alias("display_name"),
        F.lit(None).cast("string").alias("kp_segment_id"),
        F.array().cast("array<string>").alias("pain_points"),
    ).distinct()
    return legacy_documents(profiles, cells)
