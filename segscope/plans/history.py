"""What the edit feed did over time: the matrix at the end of each month, market changes, answers to requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.expressions import PROJECT_TYPES, RATING_INPUTS, impl_revenue, in_range_or_null, sub_revenue
from segscope.operators.edits import FIELD_KEY, clean_edits, field_registry, validate_edits
from segscope.operators.model import CELL_VALUE_COLUMNS
from segscope.operators.proposals import route
from segscope.operators.ranking import exact_medians, middle_rows
from segscope.operators.scenarios import DEFAULT
from segscope.operators.scoring import has_data, scored_rows, view_literals
from segscope.plans.model import Model
from segscope.session import materialize

ROW = ("id", "profile_id", "country_code", "updated_at")
# Stands for the month before the first edit.
BEFORE = "0001-01-01"
# Seqs of a record's edits that one task reads in order.
BUCKET = 1 << 20


def accepted_edits(edits: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Accepted edits of the given tables with the month of ``changed_at``, written once for all steps that read them."""
    own = edits.where(F.col("table_name").isin(*tables))
    checked = validate_edits(clean_edits(own, field_registry(edits.sparkSession)), tables)
    kept = checked.where("status = 'accepted'").drop("status", "reason", "kind")
    return materialize(kept.withColumn("month", F.trunc("changed_at", "month")), "accepted-edits")


def in_force(accepted: DataFrame) -> DataFrame:
    """Per field and month, the value that holds from that month on, and ``until``, the first month in which it no longer does.

    An edit gives way to one with a higher seq from the month of that one's
    ``changed_at`` on. Of a month's edits only the highest seq can matter, so a
    field has one row a month at most, however often it was edited.
    """
    latest = accepted.groupBy(*FIELD_KEY, "month").agg(F.max_by(F.struct("value", "seq", "changed_at"), "seq").alias("w"))
    later = Window.partitionBy(*FIELD_KEY).orderBy(F.col("w.seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = latest.select(*FIELD_KEY, "month", "w.*", F.min("month").over(later).alias("until"))
    return rows.where("until is null or month < until")


def row_versions(table: DataFrame, held: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each row of a table as it stood from the month ``since`` on, until the month ``until``: one version per month that changed it.

    ``held`` is ``in_force`` of the table's edits. ``updated_at`` is the
    changed_at of the highest-seq edit in force, if there is one.
    """
    edit = F.struct("seq", "changed_at", "month", "until", "field_name", "value")
    edits = held.groupBy(F.col("record_id").alias("id")).agg(F.collect_list(edit).alias("_edits"))
    x = table.join(edits, "id", "left").withColumn("_edits", F.coalesce("_edits", F.array().cast(edits.schema["_edits"].dataType)))
    x = x.withColumn("_starts", F.array_sort(F.array_distinct(F.concat(F.array(F.lit(BEFORE).cast("date")), F.transform("_edits", lambda e: e["month"])))))
    x = x.select("*", F.posexplode("_starts").alias("_at", "since")).withColumn("until", F.get("_starts", F.col("_at") + 1))
    x = x.withColumn("_edits", F.filter("_edits", lambda e: (e["month"] <= F.col("since")) & (e["until"].isNull() | (F.col("since") < e["until"]))))
    new = {"updated_at": F.coalesce(F.array_max("_edits")["changed_at"], "updated_at")}
    value_of = lambda c: F.get(F.filter("_edits", lambda e: e["field_name"] == c), 0)
    for c in columns:
        found = value_of(c)
        new[c] = F.when(found.isNotNull(), found["value"].try_cast(table.schema[c].dataType)).otherwise(F.col(c))
    return x.withColumns(new).drop("_edits", "_starts", "_at")


def monthly_facts(profiles: DataFrame, cells: DataFrame, ratings: DataFrame, codes: list[str], months: Column) -> DataFrame:
    """``profile_facts`` of every month, from the versions of cells and ratings.

    A profile's versions meet once; its months are made of them in place, so
    what is shuffled grows with the edits and not with the months.
    """
    version = F.struct("updated_at", "id", "since", "until", "value")
    cells = cells.where(F.col("country_code").isin(codes)).withColumn("value", F.struct(*CELL_VALUE_COLUMNS)).select("profile_id", "country_code", version.alias("cell"))
    ratings = ratings.where(F.col("country_code").isin(codes) & F.col("project_type").isin(*PROJECT_TYPES)).withColumn("value", F.struct(*[in_range_or_null(k, 1, 7).alias(k) for k in RATING_INPUTS]))
    ratings = ratings.select("profile_id", "country_code", "project_type", version.alias("rate"))
    u = profiles.select(F.col("id").alias("profile_id"), "ord", F.lit(True).alias("known"))
    u = u.unionByName(cells, allowMissingColumns=True).unionByName(ratings, allowMissingColumns=True)
    lists = {}
    for i, code in enumerate(codes):
        here = F.col("country_code") == code
        lists[f"cell_{i}"] = F.collect_list(F.when(here, F.col("cell")))
        for t in PROJECT_TYPES:
            lists[f"rate_{i}_{t}"] = F.collect_list(F.when(here & (F.col("project_type") == t), F.col("rate")))
    x = u.groupBy("profile_id").agg(F.max("ord").alias("ord"), F.max("known").alias("known"), *[v.alias(k) for k, v in lists.items()]).where("known")
    x = x.withColumn("month", F.explode(months))
    now = lambda v: (v["since"] <= F.col("month")) & (v["until"].isNull() | (F.col("month") < v["until"]))
    return x.select("month", "profile_id", "ord", *[F.array_max(F.filter(k, now))["value"].alias(k) for k in lists])


def quadrant_history(model: Model, edits: DataFrame) -> DataFrame:
    """Each profile's moves between quadrants from month to month, from the unedited tables on.

    The default scenario scores impact by rank and splits at the medians. So a
    profile has a high impact if it doesn't rank below the middle one of those
    that can be placed, and no month's profiles need to be sorted.
    """
    tables = {"country_data": model.country_data.select(*ROW, *CELL_VALUE_COLUMNS), "feasibility": model.feasibility.select(*ROW, "project_type", *RATING_INPUTS)}
    accepted = accepted_edits(edits, tables)
    # Calendar months: a few hundred at most, whatever the feed's size.
    months = sorted(r.month for r in accepted.select("month").distinct().collect())
    held = in_force(accepted)
    cells, ratings = (row_versions(tables[n], held.where(F.col("table_name") == n), c) for n, c in (("country_data", CELL_VALUE_COLUMNS), ("feasibility", RATING_INPUTS)))
    every = F.array(F.lit(BEFORE).cast("date"), *[F.lit(m) for m in months])
    facts = monthly_facts(model.profiles, cells, ratings, model.codes, every)
    scored = scored_rows(facts, model.codes, view_literals([DEFAULT], None), ("month",))
    score = F.struct("month", F.when(has_data(), F.struct("impact_dec", "feasibility")).alias("score"))
    scores = materialize(scored.groupBy("profile_id", "scope", "ord").agg(F.collect_list(score).alias("months")), "scores")

    placed = scores.select("scope", "ord", F.inline("months")).where("score is not null").select("scope", "ord", "month", "score.*")
    part = ["scope", "month"]
    limits = middle_rows(placed, part, "impact_dec", "ord").join(exact_medians(placed, part, ["feasibility"]), part)
    limits = limits.groupBy("scope").agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("middle", "feasibility_median")))).alias("limits"))

    def quadrant(m: Column) -> Column:
        limit, score = F.col("limits")[m["month"]], m["score"]
        high = F.struct(score["impact_dec"].alias("impact_dec"), F.col("ord").alias("ord")) >= limit["middle"]
        feasible = score["feasibility"] >= limit["feasibility_median"]
        label = F.when(high & feasible, DEFAULT.label_hh).when(high, DEFAULT.label_hl).when(feasible, DEFAULT.label_lh).otherwise(DEFAULT.label_ll)
        return F.struct(m["month"].alias("month"), F.when(score.isNotNull(), label).alias("quadrant"))

    x = scores.join(materialize(limits, "limits"), "scope", "left").select("scope", "profile_id", F.array_sort(F.transform("months", quadrant)).alias("q"))
    moves = F.transform("q", lambda m, i: F.struct(m["month"].alias("month"), F.get("q", i - 1)["quadrant"].alias("old_quadrant"), m["quadrant"].alias("new_quadrant")))
    x = x.select("scope", "profile_id", F.inline(moves)).where((F.col("month") > F.lit(BEFORE).cast("date")) & ~F.col("old_quadrant").eqNullSafe(F.col("new_quadrant")))
    return x.select("month", "scope", "profile_id", "old_quadrant", "new_quadrant")


def _usd(value: dict[str, Column]) -> Column:
    impl = impl_revenue(value["sites_nominal"], value["impl_addressable_pct"], value["impl_avg_ticket_usd"])
    return impl + sub_revenue(sites=value["sites_nominal"], pct=value["sub_addressable_pct"], arpu=value["sub_arpu_monthly_usd"])


def market_changes(model: Model, edits: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Gains and losses in revenue per month, country and edited input.

    Edits apply in seq order and count in the month of their ``changed_at``. A
    cell's values before an edit come from its last edits in the same range of
    seqs, else from the ranges before, else from the table, so a cell with a
    large share of all edits is spread over many tasks.
    """
    accepted = accepted_edits(edits, {"country_data": model.country_data}).where(F.col("field_name").isin(*CELL_VALUE_COLUMNS))
    e = accepted.select("record_id", "seq", "month", "field_name", "value", F.floor(F.col("seq") / bucket).alias("part"))
    own = lambda c: F.when(F.col("field_name") == c, F.struct("value"))
    earlier = Window.partitionBy("record_id", "part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    e = e.select("*", *[F.last(own(c), True).over(earlier).alias(f"_{c}") for c in CELL_VALUE_COLUMNS])
    ends = e.groupBy("record_id", "part").agg(*[F.max_by(own(c), F.when(F.col("field_name") == c, F.col("seq"))).alias(c) for c in CELL_VALUE_COLUMNS])
    parts = Window.partitionBy("record_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("record_id", "part", *[F.last(c, True).over(parts).alias(f"carried_{c}") for c in CELL_VALUE_COLUMNS])
    cells = model.cells.select(F.col("id").alias("record_id"), "country_code", *CELL_VALUE_COLUMNS)
    j = e.join(ends, ["record_id", "part"]).join(cells, "record_id")
    before, after = {}, {}
    for c in CELL_VALUE_COLUMNS:
        kind = cells.schema[c].dataType
        last = F.coalesce(f"_{c}", f"carried_{c}")
        before[c] = F.when(last.isNotNull(), last["value"].cast(kind)).otherwise(F.col(c))
        after[c] = F.when(F.col("field_name") == c, F.col("value").cast(kind)).otherwise(before[c])
    j = j.select("month", "country_code", "field_name", (_usd(after) - _usd(before)).alias("change"))
    total = lambda keep: F.sum(F.when(keep, F.col("change")).otherwise(0)).cast("double")
    return j.groupBy("month", "country_code", "field_name").agg(
        F.count(F.lit(1)).alias("n_edits"), total(F.col("change") > 0).alias("gain_usd"), total(F.col("change") < 0).alias("loss_usd")
    )


def request_outcomes(requests: DataFrame, edits: DataFrame, model: Model) -> DataFrame:
    """For every change request, the first edit afterwards of the value it asks about.

    Requests and edits of a profile, country and field are put in order of time,
    day by day; a request whose day has no later edit takes the first edit of the
    next day that has one. No request is joined with all edits of its field.
    """
    tables = {"country_data": model.country_data, "feasibility": model.feasibility}
    country, field = route(F.col("prompt"))
    key = ["profile_id", "country_code", "field_name"]
    answer = F.struct("seq", "answered_at", "changed_by", "new_value")
    rows = None
    for t in tables.values():
        part = t.select(F.col("id").alias("record_id"), "profile_id", "country_code")
        rows = part if rows is None else rows.unionByName(part)
    asked = ("sub_arpu_monthly_usd", "sub_addressable_pct", "impl_avg_ticket_usd", "need_perception", "hw_gap")
    answers = accepted_edits(edits, tables).where(F.col("field_name").isin(*asked)).join(rows, "record_id").select(
        *key, F.col("changed_at").alias("at"), "seq", F.col("changed_at").alias("answered_at"), "changed_by", F.col("value").cast("double").alias("new_value")
    )
    answers = answers.select(*key, "at", F.lit(None).cast("long").alias("request_id"), answer.alias("answer"))
    asks = requests.select("profile_id", country.alias("country_code"), field.alias("field_name"), F.col("created_at").alias("at"), F.col("request_id").cast("long"))
    events = asks.withColumn("answer", F.lit(None).cast(answers.schema["answer"].dataType)).unionByName(answers).withColumn("day", F.to_date("at"))
    # an edit at the very time of a request answers it, so the request stands first
    following = Window.partitionBy(*key, "day").orderBy("at", F.col("answer").isNotNull(), "answer.seq").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    today = events.withColumn("today", F.first("answer", True).over(following)).where("request_id is not null")
    days = events.groupBy(*key, "day").agg(F.min_by("answer", F.when(F.col("answer").isNotNull(), F.struct("at", "answer.seq"))).alias("first"))
    later = Window.partitionBy(*key).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select(*key, "day", F.first("first", True).over(later).alias("later"))
    found = today.join(days, [*key, "day"]).withColumn("x", F.coalesce("today", "later"))
    return found.select("request_id", *key, F.col("x").isNotNull().alias("answered"), "x.seq", "x.answered_at", "x.changed_by", "x.new_value")
