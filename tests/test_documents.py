"""Document parsing, validation, rescaling and market extrapolation on invented documents."""

import pyarrow as pa
import pytest

from segscope.functions.dims import country_codes
from segscope.operators import quality

# Made-up documents for the test: one clean, one with defects, one broken.
GOOD = """
id: good
display_name: Good one
kp_segment_id: ""
market_analysis:
  bms_penetration: {value: 10}
  by_country:
    CL: {sites: {nominal: 5}, implementation: {addressable_pct: 100, avg_ticket_usd: 10}, subscription: {addressable_pct: null, arpu_monthly_usd: 1}}
    MX: {sites: {nominal: 5}, implementation: {addressable_pct: 0, avg_ticket_usd: 10}, subscription: {addressable_pct: 5, arpu_monthly_usd: 1}}
    US: {sites: {nominal: 5}, implementation: {addressable_pct: 5, avg_ticket_usd: 10}, subscription: {addressable_pct: 5, arpu_monthly_usd: 1}}
  feasibility_inputs:
    need_perception: 1
    delivery_capacity: {hw_gap: 10, similar_clients_exist: 4, bms_penetration_effect: null, sustainment_upside: 7}
"""
BAD = """
id: Bad
display_name: ""
preliminary: false
market_analysis:
  by_country:
    CL: {sites: {nominal: -1}, implementation: {addressable_pct: 101, avg_ticket_usd: 10}, subscription: {addressable_pct: "25", arpu_monthly_usd: 1}}
    US: {sites: {nominal: 5}, implementation: {addressable_pct: 5, avg_ticket_usd: -10}, subscription: {addressable_pct: 5, arpu_monthly_usd: 1}}
  feasibility_inputs:
    need_perception: 0
    delivery_capacity: {hw_gap: 11}
"""


@pytest.fixture(scope="module")
def docs(spark):
    rows = [("good.yml", 0, GOOD), ("bad.yml", 1, BAD), ("broken.yml", 2, "id: [unclosed"), ("gone.yml", 3, None), ("stray.yml", None, GOOD)]
    return spark.createDataFrame(rows, "file_name string, listed_pos long, body string")


def test_country_codes_in_display_order(spark):
    c = spark.createDataFrame([("US", 2), ("CL", 0), ("MX", 1)], "code string, ord int")
    assert country_codes(c) == ["CL", "MX", "US"]
