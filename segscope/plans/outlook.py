"""Reports on how firm and how complete the matrix is: rank ranges, pending inputs and estimates for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions.expressions import PROJECT_TYPES, impl_revenue, sub_revenue
from segscope.operators.model import CELL_VALUE_COLUMNS, profile_facts
from segscope.operators.ranking import bucketed_positions
from segscope.operators.scenarios import DEFAULT
from segscope.operators.scoring import ALL, has_data, scored_rows, view_literals
from segscope.plans.model import Model

AMOUNT = "decimal(38,6)"
# Ratings that the default scenario weighs.
MATRIX_RATINGS = ("need_perception", "hw_gap")
# Ratios between inputs are counted in steps of a thousandth of a power of e.
RATIO_STEPS = 1000


def _revenue(cell: str, sites: str) -> Column:
    impl = impl_revenue(f"{cell}.{sites}", f"{cell}.impl_addressable_pct", f"{cell}.impl_avg_ticket_usd")
    sub = sub_revenue(sites=f"{cell}.{sites}", pct=f"{cell}.sub_addressable_pct", arpu=f"{cell}.sub_arpu_monthly_usd")
    return (impl + sub).cast(AMOUNT)


def rank_ranges(model: Model) -> DataFrame:
    """Each profile's revenue at its low and high site estimates, and the ranks that all ranges allow.

    A profile's best rank counts the others whose lowest revenue exceeds its
    highest; its worst rank counts those whose highest isn't below its lowest.
    Both counts come from one descending order of the amounts to count and the
    amounts to compare, cut into range buckets: what stands before an amount is
    the count, so no two profiles are compared with each other.
    """
    facts = profile_facts(model.profiles, model.country_data, None, model.codes, (*CELL_VALUE_COLUMNS, "sites_low", "sites_high"))
    cells = []
    for i, code in enumerate(model.codes):
        usd = _revenue(f"cell_{i}", "sites_nominal")
        other = [F.when(F.col(f"cell_{i}.{s}").isNotNull(), _revenue(f"cell_{i}", s)) for s in ("sites_low", "sites_high")]
        cells.append((code, {"low": F.least(usd, *other), "usd": usd, "high": F.greatest(usd, *other)}))
    none = F.lit(0).cast(AMOUNT)
    total = {k: sum((c[k] for _, c in cells), none).cast(AMOUNT) for k in ("low", "usd", "high")}
    scopes = [F.struct(F.lit(s).alias("scope"), *[v.alias(k) for k, v in c.items()]) for s, c in [*cells, (ALL, total)]]
    ranges = facts.select("profile_id", "ord", F.inline(F.array(*scopes)))

    def entry(which: str, amount: str, place: int, counted: int, asks: bool) -> Column:
        return F.struct(
            F.lit(which).alias("which"), F.col(amount).alias("amount"), F.lit(place).alias("place"), F.lit(counted).alias("counted"), F.lit(asks).alias("asks")
        )

    # At equal amounts, the one with the smaller place stands first.
    entries = F.array(
        entry("rank", "usd", 0, 1, True),
        entry("best", "high", 0, 0, True), entry("best", "low", 1, 1, False),
        entry("worst", "high", 0, 1, False), entry("worst", "low", 1, 0, True),
    )
    listed = ranges.select("*", F.inline(entries))
    order = [F.col("amount").desc(), F.col("place").asc(), F.col("ord").asc()]
    found = bucketed_positions(listed, ["scope", "which"], order, value=F.col("counted")).where("asks")
    at = lambda which: F.max(F.when(F.col("which") == which, F.col("_before")))
    usd = lambda c: F.first(c).cast("double")
    return found.groupBy("scope", "profile_id").agg(
        usd("low").alias("impact_low"), usd("usd").alias("impact_usd"), usd("high").alias("impact_high"),
        (at("rank") + 1).cast("int").alias("rank"), (at("best") + 1).cast("int").alias("best_rank"), at("worst").cast("int").alias("worst_rank"),
    )


def expected_inputs(codes: list[str]) -> Column:
    """Every input that the matrix reads of a ``profile_facts`` row: country_code, project_type, field and value."""
    grid = []
    for i, code in enumerate(codes):
        fields = [(None, c, f"cell_{i}.{c}") for c in CELL_VALUE_COLUMNS]
        fields += [(t, r, f"rate_{i}_{t}.{r}") for t in PROJECT_TYPES for r in MATRIX_RATINGS]
        grid += [
            F.struct(
                F.lit(code).alias("country_code"), F.lit(t).cast("string").alias("project_type"), F.lit(name).alias("field"), F.col(at).cast("double").alias("value")
            )
            for t, name, at in fields
        ]
    return F.array(*grid)


def pending_inputs(model: Model) -> DataFrame:
    """Inputs of the matrix that are missing, with the profile's impact and whether it can be placed in that country.

    The grid of expected inputs is made from each profile's one row of facts and
    never stored.
    """
    total = sum((_revenue(f"cell_{i}", "sites_nominal") for i in range(len(model.codes))), F.lit(0).cast(AMOUNT))
    pending = F.filter(expected_inputs(model.codes), lambda x: x["value"].isNull())
    facts = model.facts.withColumns({"pending": pending, "total": total.cast("double")})
    rows = scored_rows(facts, model.codes, view_literals([DEFAULT], None), ("pending", "total"))
    rows = rows.select("profile_id", "scope", has_data().alias("placed"), "total", F.explode("pending").alias("x"))
    return rows.where("scope = x.country_code").select("profile_id", "x.country_code", "x.project_type", "x.field", "placed", F.col("total").alias("impact_usd"))


def estimate_inputs(model: Model) -> DataFrame:
    """Every expected input with its value, if it has one, and an estimate that doesn't depend on that value.

    A field's values of one profile move together: a segment with many sites in
    one country has many in the next. So an input is estimated from the
    profile's other values of the field, each scaled by the typical ratio of the
    two places (country and project type), and the mean is taken. A profile
    without other values gets the place's median; failing that, the mean of all
    other values of the field. There is no estimate if there are none.

    Profiles fall into two halves, and each half's ratios and medians are
    learned from the other, so that no value has a part in its own estimate.
    Ratios are medians weighted by the value to scale, which keeps errors in the
    field's own unit small. They come from counts, so reruns agree and no group
    of values is held in one task.
    """
    place = lambda x: F.concat_ws("|", x["country_code"], x["project_type"])
    entry = lambda source, value: F.struct(source.alias("source"), value.alias("seen"))
    half = F.crc32(F.col("profile_id").cast("binary")) % 2
    inputs = model.facts.select("profile_id", half.alias("half"), expected_inputs(model.codes).alias("inputs"))
    x = F.col("x")
    others = F.filter("inputs", lambda o: (o["field"] == x["field"]) & (place(o) != place(x)) & (o["value"] >= 0))
    rows = inputs.select("*", F.explode("inputs").alias("x")).select(
        "profile_id", "half", "x.*", place(x).alias("place"), F.transform(others, lambda o: entry(place(o), o["value"])).alias("others")
    )

    # The ratio to a constant 1, under an empty source, is the place's median.
    sources = F.array_append("others", entry(F.lit(""), F.lit(1.0)))
    pairs = rows.where("value > 0").select((1 - F.col("half")).alias("half"), "field", "place", "value", F.inline(sources)).where("seen > 0")
    step = F.round(F.log(F.col("value") / F.col("seen")) * RATIO_STEPS).cast("int")
    keys = ["half", "field", "place", "source"]
    counts = pairs.groupBy(*keys, step.alias("step")).agg(F.sum(F.ceil("seen")).alias("weight"))
    ratios = counts.groupBy(*keys).agg(F.exp(F.percentile("step", 0.5, F.col("weight")) / RATIO_STEPS).alias("ratio"))
    ratios = ratios.groupBy(*keys[:3]).agg(F.map_from_entries(F.collect_list(F.struct("source", "ratio"))).alias("ratios"))
    exact = F.col("value").cast("decimal(18,2)")
    fields = rows.groupBy("field").agg(F.sum(exact).alias("sum"), F.count("value").alias("n"))

    # Both tables have a few rows for each country, whatever the number of profiles.
    found = rows.join(F.broadcast(ratios), keys[:3], "left").join(F.broadcast(fields), "field")
    scaled = F.aggregate("others", F.lit(0.0), lambda total, o: total + o["seen"] * F.coalesce(F.col("ratios")[o["source"]], F.lit(1.0)))
    rest = F.try_divide(F.col("sum") - F.coalesce(exact, F.lit(0)), F.col("n") - F.col("value").isNotNull().cast("int")).cast("double")
    estimate = F.coalesce(F.try_divide(scaled, F.size("others")), F.col("ratios")[""], rest)
    low = F.when(F.col("field").isin(*MATRIX_RATINGS), 1.0).otherwise(0.0)
    high = F.when(F.col("field").isin(*MATRIX_RATINGS), 7.0).when(F.col("field").endswith("_pct"), 100.0)
    bounded = F.when(estimate.isNotNull(), F.least(F.greatest(estimate, low), high))
    return found.select("profile_id", "country_code", "project_type", "field", "value", bounded.alias("estimate"))
