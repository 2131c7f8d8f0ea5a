"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``base_dir`` (``<name>.parquet``), runs one report or pipeline, and
returns its result as a DataFrame. Jobs that also write (exports, imports,
edit runs, streams) write under a fresh folder inside the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.dims import country_codes
from segscope.operators import composition, edits, identity, proposals, quality, repair, reshape, rollups, sizing
from segscope.operators.scenarios import resolve_scenarios as resolve_scenario_table
from segscope.operators.scenarios import validate_scenarios as validate_scenario_table
from segscope.plans import history, imports, matrix, merge, outlook
from segscope.plans.model import Model
from segscope.session import materialize, prepare, work_dir
from segscope.sources import documents
from segscope.sources.tables import MODEL_TABLES, Tables, table_path
from segscope.streaming.edit_stream import EditStreamJob, edit_stream

# Timestamp stamped on rows created by a document import, so reruns give identical tables.
IMPORT_STAMP = "2026-12-31 00:00:00"
# Sync time stamped on profiles enriched from the catalog in the catalog job.
CATALOG_SYNC_STAMP = "2026-12-31 00:00:00"


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(prepare(spark), base_dir)


def _model(spark: SparkSession, base_dir: str) -> Model:
    return Model.from_tables(_tables(spark, base_dir))


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# ---- scoring and classification ------------------------------------------------


def priority_matrix(spark, base_dir):
    """Every profile in every scope: impact, normalized impact, feasibility, scorable flag, quadrant."""
    return matrix.priority_matrix(_model(spark, base_dir))


def scenario_sweep(spark, base_dir):
    """The matrix under every stored scenario (merged onto the defaults) and every mode."""
    t = _tables(spark, base_dir)
    return matrix.scenario_sweep(Model.from_tables(t), resolve_scenario_table(t.scenario_overrides))


def scenario_quadrant_moves(spark, base_dir):
    """Per stored scenario, profiles whose quadrant differs from the default scenario's."""
    t = _tables(spark, base_dir)
    return matrix.scenario_quadrant_moves(Model.from_tables(t), resolve_scenario_table(t.scenario_overrides))


def mode_comparison(spark, base_dir):
    return matrix.mode_comparison(_model(spark, base_dir))


def impact_by_scope(spark, base_dir):
    return matrix.impact_by_scope(_model(spark, base_dir))


def normalize_linear(spark, base_dir):
    return matrix.normalized_impact(_model(spark, base_dir), "linear")


def normalize_log(spark, base_dir):
    return matrix.normalized_impact(_model(spark, base_dir), "log")


def normalize_quantile(spark, base_dir):
    return matrix.normalized_impact(_model(spark, base_dir), "quantile")


def rank_profiles(spark, base_dir):
    return matrix.rank_profiles(_model(spark, base_dir))


def feasibility_score(spark, base_dir):
    return matrix.feasibility_score(_model(spark, base_dir))


def mean_ratings(spark, base_dir):
    return matrix.mean_ratings(_model(spark, base_dir))


def orient_ratings(spark, base_dir):
    return matrix.orient_ratings(_model(spark, base_dir))


def slice_ratings(spark, base_dir):
    """Rating rows feeding each (scope, mode) view."""
    m = _model(spark, base_dir)
    r = m.ratings.select("profile_id", "country_code", "project_type")
    r = rollups.with_scopes(r)
    modes = F.array(
        F.lit("full"), F.when(F.col("project_type") == "implementation", F.lit("implementation_only")).otherwise(F.lit("subscription_only"))
    )
    return r.select("scope", F.explode(modes).alias("mode"), "profile_id", "country_code", "project_type")


def revenue_mix(spark, base_dir):
    return matrix.revenue_mix(_model(spark, base_dir))


def scope_totals(spark, base_dir):
    return matrix.scope_totals(_model(spark, base_dir))


def flag_scorable(spark, base_dir):
    return matrix.flag_scorable(_model(spark, base_dir))


def coverage_counts(spark, base_dir):
    return matrix.coverage_counts(_model(spark, base_dir))


def classify_quadrants(spark, base_dir):
    return matrix.classify_quadrants(_model(spark, base_dir))


def quadrant_thresholds(spark, base_dir):
    return matrix.quadrant_thresholds(_model(spark, base_dir))


def axis_bounds(spark, base_dir):
    return matrix.axis_bounds(_model(spark, base_dir))


def matrix_points(spark, base_dir):
    return matrix.matrix_points(_model(spark, base_dir))


def rank_ranges(spark, base_dir):
    """How firm each profile's rank is, given the low and high site estimates of all profiles."""
    return outlook.rank_ranges(_model(spark, base_dir))


def pending_inputs(spark, base_dir):
    """Every input of the matrix that is still missing, with the profile's market size."""
    return outlook.pending_inputs(_model(spark, base_dir))


def estimate_inputs(spark, base_dir):
    """Every input of the matrix with an estimate from the rest of the model, to fill gaps and spot odd values."""
    return outlook.estimate_inputs(_model(spark, base_dir))


def publish_report(spark, base_dir, dest: str | None = None):
    """Scope-all matrix with display labels, written as a header-first CSV (UTF-8)."""
    dest = dest or _run_folder(spark, "publish_report")
    labels = matrix.publish_labels(_model(spark, base_dir))
    labels.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(dest)
    return spark.read.schema(labels.schema).option("header", True).option("encoding", "UTF-8").csv(dest)


def master_table(spark, base_dir):
    """Wide report per scope and profile: identity, economics, attributes, ratings, score, quadrant, rank."""
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    mx = matrix.priority_matrix(m)
    ranks = matrix.rank_profiles(m).select("scope", "profile_id", "rank")
    econ = rollups.weighted_economics(m.cells)
    ratings = rollups.rating_summary(m.ratings)
    ident = identity.resolve_identity(t.profiles, t.segment_catalog).withColumnRenamed("id", "profile_id")
    own = m.cells.select(
        F.col("country_code").alias("scope"),
        "profile_id",
        F.col("brands_range_low").alias("brands_low"),
        F.col("brands_range_high").alias("brands_high"),
        F.col("bms_penetration_value").cast("double").alias("bms"),
        F.col("typical_site_sqft_nominal").cast("bigint").alias("sqft"),
        F.col("market_concentration_value").alias("concentration"),
    )
    rolled = rollups.rollup_attributes(m.cells).withColumn("scope", F.lit("all"))
    attrs = own.unionByName(rolled)
    return (
        mx.join(ident, "profile_id", "left")
        .join(econ.withColumnRenamed("impl_usd", "econ_impl_usd").withColumnRenamed("sub_usd", "econ_sub_usd"), ["scope", "profile_id"], "left")
        .join(attrs, ["scope", "profile_id"], "left")
        .join(ratings, ["scope", "profile_id"], "left")
        .join(ranks, ["scope", "profile_id"], "left")
    )


# ---- sizing ----------------------------------------------------------------------


def cell_revenue(spark, base_dir):
    return sizing.cell_revenue(_model(spark, base_dir).cells)


def revenue_by_mode(spark, base_dir):
    return sizing.revenue_by_mode(_model(spark, base_dir).cells)


def adjusted_revenue(spark, base_dir):
    return sizing.adjusted_revenue(_model(spark, base_dir).cells)


def densify_cells(spark, base_dir):
    """Every profile × country; cell values where a cell exists, null otherwise."""
    m = _model(spark, base_dir)
    f = m.market_facts
    grid = F.array(*[F.struct(F.lit(c).alias("country_code"), F.col(f"cell_{i}").alias("cell")) for i, c in enumerate(m.codes)])
    x = f.select("profile_id", F.explode(grid).alias("g"))
    return x.select(
        "profile_id",
        "g.country_code",
        F.col("g.cell").isNotNull().alias("has_cell"),
        *[F.col(f"g.cell.{c}").alias(c) for c in ("sites_nominal", "impl_addressable_pct", "impl_avg_ticket_usd", "sub_addressable_pct", "sub_arpu_monthly_usd")],
    )


def extrapolate_markets(spark, base_dir):
    e = sizing.extrapolate_markets(_tables(spark, base_dir).market_estimates)
    return e.select("profile_id", "country_code", "sites_low", "sites_nominal", "sites_high", "impl_avg_ticket_usd", "sub_arpu_monthly_usd")


def populate_documents(spark, base_dir, dest: str | None = None):
    """Estimated MX and CL markets from US inputs, written as one legacy-shape document per profile."""
    dest = dest or _run_folder(spark, "populate_documents")
    e = sizing.extrapolate_markets(_tables(spark, base_dir).market_estimates)
    imports.estimated_documents(e).write.mode("overwrite").json(dest)
    return e


# ---- roll-ups ----------------------------------------------------------------------


def weighted_economics(spark, base_dir):
    return rollups.weighted_economics(_model(spark, base_dir).cells)


def rollup_attributes(spark, base_dir):
    return rollups.rollup_attributes(_model(spark, base_dir).cells)


def rating_summary(spark, base_dir):
    return rollups.rating_summary(_model(spark, base_dir).ratings)


def site_footprint(spark, base_dir):
    m = _model(spark, base_dir)
    return rollups.site_footprint(m.cells, m.profiles)


def ratings_pivot(spark, base_dir):
    m = _model(spark, base_dir)
    return rollups.ratings_pivot(m.ratings, m.codes)


def rating_grid_counts(spark, base_dir):
    return rollups.rating_grid_counts(_tables(spark, base_dir).feasibility)


# ---- composition -------------------------------------------------------------------


def _full_values(m: Model) -> DataFrame:
    return composition.cell_values(m.cells, "full")


def market_cube(spark, base_dir):
    return composition.market_cube(_full_values(_model(spark, base_dir)))


def market_shares(spark, base_dir):
    return composition.market_shares(_full_values(_model(spark, base_dir)))


def mosaic_by_country(spark, base_dir):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    return composition.mosaic_by_country(_full_values(m), m.profiles, t.countries)


def mosaic_by_profile(spark, base_dir):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    return composition.mosaic_by_profile(_full_values(m), m.profiles, t.countries)


def top_profiles(spark, base_dir):
    m = _model(spark, base_dir)
    return composition.top_profiles(_full_values(m), m.profiles, 10)


def select_cells(spark, base_dir):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    return composition.select_cells(t.saved_selections, m.cells, m.profiles, m.codes)


def reconcile_selections(spark, base_dir):
    t = _tables(spark, base_dir)
    return composition.reconcile_selections(t.saved_selections, t.profiles)


def selection_reports(spark, base_dir):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    return composition.selection_reports(t.saved_selections, m.cells, m.profiles, t.countries, m.codes)


# ---- identity and catalog -------------------------------------------------------------


def resolve_identity(spark, base_dir):
    t = _tables(spark, base_dir)
    return identity.resolve_identity(t.profiles, t.segment_catalog)


def catalog_status_counts(spark, base_dir):
    t = _tables(spark, base_dir)
    return identity.catalog_status_counts(identity.resolve_identity(t.profiles, t.segment_catalog))


def enrich_from_catalog(spark, base_dir):
    t = _tables(spark, base_dir)
    return identity.enrich_from_catalog(t.profiles, t.segment_catalog, CATALOG_SYNC_STAMP)


def profile_detail(spark, base_dir):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    return identity.profile_detail(m.cells, t.profiles, t.segment_catalog)


# ---- documents and reshaping ------------------------------------------------------------


def _docs(spark, base_dir):
    return documents.ingest_documents(_tables(spark, base_dir).profile_docs)[0]


def ingest_documents(spark, base_dir, dest: str | None = None):
    """Parsed listed documents; those that are missing or don't parse are written to ``dest``."""
    records, errors = documents.ingest_documents(_tables(spark, base_dir).profile_docs)
    errors.write.mode("overwrite").json(dest or _run_folder(spark, "ingest_errors"))
    return records.select("file_id", "ord", "doc_id", "n_countries")


def shred_documents(spark, base_dir):
    return documents.shred_cells(_docs(spark, base_dir))


def document_profiles(spark, base_dir):
    return documents.document_profiles(_docs(spark, base_dir)).drop("ord")


def fan_out_ratings(spark, base_dir):
    t = _tables(spark, base_dir)
    legacy = documents.legacy_ratings(documents.ingest_documents(t.profile_docs)[0])
    return reshape.fan_out_ratings(legacy, country_codes(t.countries))


def rescale_ratings(spark, base_dir):
    docs = _docs(spark, base_dir)
    r = docs.select(
        documents.text("id").alias("profile_id"),
        documents.num("market_analysis.bms_penetration.value").alias("bms_penetration_value"),
        *[documents.num(p).alias(k) for k, p in documents.RATING_PATHS],
    )
    return reshape.rescale_ratings(r, ["bms_penetration_value"] + [k for k, _ in documents.RATING_PATHS])


def backfill_attributes(spark, base_dir):
    m = _model(spark, base_dir)
    parents = documents.profile_attributes(_docs(spark, base_dir))
    # one parent per profile id: documents may repeat an id
    parents = parents.groupBy("profile_id").agg(*[F.max(c).alias(c) for c in parents.columns if c != "profile_id"])
    cols = ["typical_site_sqft_nominal", "market_concentration_value", "brands_range_low"]
    b = reshape.backfill_attributes(m.cells, parents, cols)
    return b.select("profile_id", "country_code", *cols)


def insert_missing(spark, base_dir):
    d = _tables(spark, base_dir).feasibility_descriptions.select("input_name", "project_type", "description")
    return reshape.insert_missing(d, reshape.rubric_seed(spark), ["input_name", "project_type"])


def nest_profiles(spark, base_dir):
    m = _model(spark, base_dir)
    return reshape.nest_profiles(m.profiles, m.cells, m.ratings)


def attach_rubric(spark, base_dir):
    t = _tables(spark, base_dir)
    return reshape.attach_rubric(Model.from_tables(t).ratings, t.feasibility_descriptions)


def import_profile_documents(spark, base_dir, dest: str | None = None):
    """Import the listed documents into fresh current tables under ``dest``."""
    t = _tables(spark, base_dir)
    dest = dest or _run_folder(spark, "import")
    return imports.import_profile_documents(
        spark, t.profile_docs, country_codes(t.countries), t.feasibility_descriptions, dest, IMPORT_STAMP
    )


def merge_documents(spark, base_dir, dest: str | None = None):
    """Reload the listed documents into the current tables, under ``dest``, without losing edits."""
    t = _tables(spark, base_dir)
    dest = dest or _run_folder(spark, "merge")
    return merge.merge_documents(t.profile_docs, t.edits, {n: t[n] for n in MODEL_TABLES}, country_codes(t.countries), dest, IMPORT_STAMP)


def load_model(spark, base_dir):
    """Scan the model tables (falling back to the documents) and report what was loaded."""
    t = _tables(spark, base_dir)
    tables, source, error = imports.load_model(spark, base_dir, t.profile_docs, country_codes(t.countries), IMPORT_STAMP)
    counts = quality.table_counts(tables)
    return counts.select("table_name", "n", F.lit(source).alias("source"), F.lit(error).cast("string").alias("error"))


def overwrite_model(spark, base_dir, dest: str | None = None):
    t = _tables(spark, base_dir)
    dest = dest or _run_folder(spark, "model")
    return imports.overwrite_model(spark, {n: t[n] for n in ("profiles", "country_data", "feasibility")}, dest)


def export_documents(spark, base_dir, dest: str | None = None):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    dest = dest or _run_folder(spark, "documents")
    return imports.export_documents(t.profiles, m.cells, m.ratings, dest)


# ---- data quality ---------------------------------------------------------------------------


def validate_documents(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.validate_documents(documents.parse_documents(t.profile_docs), country_codes(t.countries))


def check_constraints(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.check_constraints(t.profiles, t.country_data, t.feasibility, country_codes(t.countries))


def repair_model(spark, base_dir, dest: str | None = None):
    """Market and rating tables that pass every constraint, written to ``dest``, and what was changed for it."""
    t = _tables(spark, base_dir)
    dest = dest or _run_folder(spark, "repair")
    return repair.repair_model(t.profiles, t.country_data, t.feasibility, country_codes(t.countries), dest)


def reconcile_fields(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.reconcile_fields(_docs(spark, base_dir), t.profiles, t.country_data)


def reconcile_counts(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.reconcile_counts(t.profile_docs, {n: t[n] for n in MODEL_TABLES}, len(country_codes(t.countries)))


def table_counts(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.table_counts({n: t[n] for n in MODEL_TABLES})


def key_set_diff(spark, base_dir):
    t = _tables(spark, base_dir)
    return quality.key_set_diff(t.profile_docs, t.profiles)


def data_quality_summary(spark, base_dir):
    return quality.data_quality_summary(
        validate_documents(spark, base_dir), check_constraints(spark, base_dir), reconcile_fields(spark, base_dir)
    )


def validate_scenarios(spark, base_dir):
    return validate_scenario_table(_tables(spark, base_dir).scenario_overrides)


def resolve_scenarios(spark, base_dir):
    r = resolve_scenario_table(_tables(spark, base_dir).scenario_overrides)
    return r.select(
        "scenario_id",
        "mode",
        "horizon_years",
        "normalization",
        "w_need",
        "w_hw_gap",
        "w_similar",
        "w_bms",
        "w_sustainment",
        "invert_hw_gap",
        "aggregation",
        "thresholds_mode",
    )


# ---- edits --------------------------------------------------------------------------------------


def _edit_run(spark, base_dir):
    t = _tables(spark, base_dir)
    tabs = {n: t[n] for n in edits.EDITABLE_TABLES}
    return t, tabs, edits.apply_edits(t.edits, tabs, edits.field_registry(spark))


def clean_edits(spark, base_dir):
    c = edits.clean_edits(_tables(spark, base_dir).edits, edits.field_registry(spark))
    return c.select("seq", "table_name", "record_id", "field_name", "value", "status")


def apply_edits(spark, base_dir, dest: str | None = None):
    """Apply the whole edit feed; write new table snapshots, rejects and the audit log."""
    dest = dest or _run_folder(spark, "edits")
    t = _tables(spark, base_dir)
    tabs = {n: t[n] for n in edits.EDITABLE_TABLES}
    out = edits.apply_edits(t.edits, tabs, edits.field_registry(spark), stage_dir=f"{dest}/stage")
    for n in edits.EDITABLE_TABLES:
        out[n].write.mode("overwrite").parquet(f"{dest}/{n}")
    out["rejects"].write.mode("overwrite").parquet(f"{dest}/rejects")
    out["audit"].write.mode("append").parquet(f"{dest}/audit_log")
    return out["final_values"]


def audit_trail(spark, base_dir):
    t = _tables(spark, base_dir)
    tabs = {n: t[n] for n in edits.EDITABLE_TABLES}
    checked = edits.validate_edits(edits.clean_edits(t.edits, edits.field_registry(spark)), tabs)
    # written once, as the trail reads the accepted edits several times
    return edits.audit_trail(materialize(checked.where("status = 'accepted'"), "accepted-edits"), tabs)


def recent_edits(spark, base_dir):
    return edits.recent_edits(_edit_run(spark, base_dir)[2]["accepted"], 50)


def edit_quadrant_moves(spark, base_dir):
    """Profiles whose default-scenario quadrant changes once the whole edit feed is applied."""
    t = _tables(spark, base_dir)
    codes = country_codes(t.countries)
    tabs = {n: t[n] for n in ("profiles", "country_data", "feasibility")}
    out = edits.edited_tables(t.edits, tabs, edits.field_registry(spark))
    before = matrix.priority_matrix(Model(t.profiles, t.country_data, t.feasibility, codes))
    after = matrix.priority_matrix(Model(out["profiles"], out["country_data"], out["feasibility"], codes))
    j = before.select("scope", "profile_id", F.col("quadrant").alias("old_quadrant")).join(
        after.select("scope", "profile_id", F.col("quadrant").alias("new_quadrant")), ["scope", "profile_id"], "full_outer"
    )
    return j.where(~F.col("old_quadrant").eqNullSafe(F.col("new_quadrant")))


def quadrant_history(spark, base_dir):
    """Every profile's moves between quadrants, month by month, as the edit feed made them."""
    t = _tables(spark, base_dir)
    return history.quadrant_history(Model.from_tables(t), t.edits)


def market_changes(spark, base_dir):
    """Revenue gained and lost through edits, per month, country and edited input."""
    t = _tables(spark, base_dir)
    return history.market_changes(Model.from_tables(t), t.edits)


def request_outcomes(spark, base_dir):
    """Whether the value a change request asks about was edited afterwards, when, by whom and to what."""
    t = _tables(spark, base_dir)
    return history.request_outcomes(t.patch_requests, t.edits, Model.from_tables(t))


def propose_patches(spark, base_dir):
    t = _tables(spark, base_dir)
    m = Model.from_tables(t)
    return proposals.propose_patches(t.patch_requests, m.cells, _docs(spark, base_dir))


def recent_proposals(spark, base_dir):
    return proposals.recent_proposals(_tables(spark, base_dir).patch_requests, 20)


# ---- streaming ----------------------------------------------------------------------------------


def _stream(spark, base_dir, dest: str | None, publish_matrix: bool, files_per_batch: int | None = None):
    t = _tables(spark, base_dir)
    dest = (dest or _run_folder(spark, "edit_stream")).rstrip("/")
    job = EditStreamJob(spark, {n: t[n] for n in edits.EDITABLE_TABLES}, country_codes(t.countries), f"{dest}/out", publish_matrix)
    job.run(edit_stream(spark, table_path(base_dir, "edits"), t.edits.schema, files_per_batch=files_per_batch), f"{dest}/checkpoint")
    return job


def live_priority_matrix(spark, base_dir, dest: str | None = None, files_per_batch: int | None = None):
    """Run the edit stream to the end of the feed and return the last published matrix.

    The three stream jobs keep their results and progress in ``dest``. Started
    again with the same one, they read only what has arrived since.
    """
    job = _stream(spark, base_dir, dest, True, files_per_batch)
    found = job.latest("matrix")
    return priority_matrix(spark, base_dir) if found is None else found


def stream_apply_edits(spark, base_dir, dest: str | None = None, files_per_batch: int | None = None):
    """The final value of every field that the stream has edited; table snapshots lie in ``dest``."""
    state = _stream(spark, base_dir, dest, False, files_per_batch).latest("state")
    columns = "table_name string, record_id string, field_name string, value string, seq long"
    return spark.createDataFrame([], columns) if state is None else state.select("table_name", "record_id", "field_name", "value", "seq")


def stream_audit_log(spark, base_dir, dest: str | None = None, files_per_batch: int | None = None):
    """One audit row for every accepted edit that has arrived."""
    log = _stream(spark, base_dir, dest, False, files_per_batch).latest("audit")
    columns = "seq long, table_name string, record_id string, field_name string, new_value string"
    return spark.createDataFrame([], columns) if log is None else log.select("seq", "table_name", "record_id", "field_name", "new_value")
