"""Column expressions shared by the jobs: revenue, rounding, clamping, labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen. Money is computed in exact decimals and cast to double once, after
summing, so ranks and median splits do not depend on summation order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_INPUTS = (
    "need_perception",
    "hw_gap",
    "similar_clients_exist",
    "bms_penetration_effect",
    "sustainment_upside",
)
PROJECT_TYPES = ("implementation", "subscription")
MODES = ("full", "implementation_only", "subscription_only")
CONCENTRATIONS = ("fragmented", "mixed", "concentrated")
DEFAULT_HORIZON = 3

_CENT = Decimal("0.01")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def zero_if_null(x) -> Column:
    return F.coalesce(_c(x), F.lit(0))


def impl_revenue(sites="sites_nominal", pct="impl_addressable_pct", ticket="impl_avg_ticket_usd") -> Column:
    """One-off revenue of a cell: sites × pct/100 × ticket, nulls as 0, exact decimal."""
    return (
        zero_if_null(sites).cast("decimal(10,0)")
        * F.coalesce(_c(pct), F.lit(Decimal("0.00")))
        * F.coalesce(_c(ticket), F.lit(Decimal("0.00")))
        * F.lit(_CENT)
    )


def sub_revenue_monthly(sites="sites_nominal", pct="sub_addressable_pct", arpu="sub_arpu_monthly_usd") -> Column:
    """Recurring revenue of a cell for one month: sites × pct/100 × monthly ARPU."""
    return (
        zero_if_null(sites).cast("decimal(10,0)")
        * F.coalesce(_c(pct), F.lit(Decimal("0.00")))
        * F.coalesce(_c(arpu), F.lit(Decimal("0.00")))
        * F.lit(_CENT)
    )


def sub_revenue(horizon=DEFAULT_HORIZON, **kw) -> Column:
    """Recurring revenue over ``horizon`` years (12 × horizon months), no discounting."""
    months = F.lit(12 * horizon) if isinstance(horizon, int) else (_c(horizon) * 12)
    return sub_revenue_monthly(**kw) * months.cast("decimal(10,0)")


def by_mode(mode, impl: Column, sub: Column) -> Column:
    """Pick the revenue a mode counts; an unknown mode counts both."""
    m = F.lit(mode) if isinstance(mode, str) else mode
    return (
        F.when(m == "implementation_only", impl)
        .when(m == "subscription_only", sub)
        .otherwise(impl + sub)
    )


def round_half_up(x, digits: int = 0) -> Column:
    """Round half toward +infinity (floor(x·10^d + 0.5)/10^d), as displayed figures do."""
    x = _c(x)
    if digits == 0:
        return F.floor(x + F.lit(0.5))
    k = float(10**digits)
    return F.floor(x * F.lit(k) + F.lit(0.5)) / F.lit(k)


def clamp(x, lo: float, hi: float) -> Column:
    """Null-preserving clamp; ``greatest``/``least`` alone would turn null into a bound."""
    x = _c(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def unit_to_score(fraction: Column) -> Column:
    """Map a fraction clamped to [0, 1] onto the 1..10 axis."""
    return F.lit(1.0) + F.lit(9.0) * F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))


def in_range_or_null(x, lo: float, hi: float) -> Column:
    """Keep a rating inside [lo, hi]; anything outside becomes null."""
    x = _c(x)
    return F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), x)


def rescale_10_to_7(x) -> Column:
    """Legacy 1..10 rating to the 1..7 scale: round((v − 1)/9 × 6 + 1, 1), half away from zero."""
    v = _c(x).cast("double")
    return F.round((v - F.lit(1.0)) / F.lit(9.0) * F.lit(6.0) + F.lit(1.0), 1).cast("decimal(3,1)")


def money_label(x) -> Column:
    """$1.2B / $1.2M / $12K / $12; null is $0, NaN and infinities are an em dash."""
    v = _c(x).cast("double")
    return (
        F.when(v.isNull(), F.lit("$0"))
        .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit("—"))
        .when(v >= F.lit(1e9), F.concat(F.lit("$"), F.format_string("%.1f", round_half_up(v / F.lit(1e9), 1)), F.lit("B")))
        .when(v >= F.lit(1e6), F.concat(F.lit("$"), F.format_string("%.1f", round_half_up(v / F.lit(1e6), 1)), F.lit("M")))
        .when(v >= F.lit(1e3), F.concat(F.lit("$"), round_half_up(v / F.lit(1e3)).cast("bigint").cast("string"), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), round_half_up(v).cast("bigint").cast("string")))
    )


def rating_label(x) -> Column:
    """An integral value as is, otherwise one decimal; null is an em dash."""
    v = _c(x).cast("double")
    return (
        F.when(v.isNull(), F.lit("—"))
        .when(v == F.floor(v), F.floor(v).cast("string"))
        .otherwise(F.format_string("%.1f", round_half_up(v, 1)))
    )


def strip_yml(x) -> Column:
    """File name without a trailing .yml."""
    return F.regexp_replace(_c(x), r"\.yml$", "")
