"""Rank ranges, pending inputs and the reports on the edit feed, against plain Python over the same tables."""
from datetime import date
from decimal import Decimal as D

import pytest

CELL = ("sites_nominal", "impl_addressable_pct", "impl_avg_ticket_usd", "sub_addressable_pct", "sub_arpu_monthly_usd")


def usd(sites, impl_pct, ticket, sub_pct, arpu):
    v = [D(0) if x is None else D(x) for x in (sites, impl_pct, ticket, sub_pct, arpu)]
    return v[0] * (v[1] * v[2] + v[3] * v[4] * 36) / 100


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_a_row_has_one_version_for_each_month_that_changed_it(spark):
    from segscope.plans.history import row_versions

    rows = spark.sql("select 'a' id, 1 sites_nominal, timestamp'2024-12-01' updated_at union all select 'b', 2, timestamp'2024-12-01'")
    edit = "'country_data' table_name, 'a' record_id, 'sites_nominal' field_name"
    # the edit of March is undone in May by a later one; a year may pass without any
    held = spark.sql(
        f"select {edit}, date'2025-03-01' month, '5' value, 7L seq, timestamp'2025-03-09' changed_at, date'2025-05-01' until "
        f"union all select {edit}, date'2025-05-01', null, 9L, timestamp'2025-05-02', null"
    )
    found = row_versions(rows, held, ("sites_nominal",)).collect()
    day = lambda m: date(2025, m, 1)
    first = date(1, 1, 1)
    assert {(r.id, r.since, r.until, r.sites_nominal, r.updated_at.month) for r in found} == {
        ("a", first, day(3), 1, 12), ("a", day(3), day(5), 5, 3), ("a", day(5), None, None, 5), ("b", first, None, 2, 12)
    }
    assert len(found) == 4
