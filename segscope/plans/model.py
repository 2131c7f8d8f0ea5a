"""The market model handed to every report: tables plus the country codes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from segscope.functions.dims import country_codes
from segscope.operators.model import clean_cells, clean_ratings, profile_facts


@dataclass
class Model:
    profiles: DataFrame
    country_data: DataFrame
    feasibility: DataFrame
    codes: list[str]
    rank_strategy: str = "buckets"

    @classmethod
    def from_tables(cls, tables) -> "Model":
        """Build from a ``Tables`` accessor (or any mapping of table name → DataFrame)."""
        return cls(
            tables["profiles"],
            tables["country_data"],
            tables["feasibility"],
            country_codes(tables["countries"]),
        )

    @cached_property
    def cells(self) -> DataFrame:
        return clean_cells(self.country_data, self.profiles, self.codes)

    @cached_property
    def ratings(self) -> DataFrame:
        return clean_ratings(self.feasibility, self.profiles, self.codes)

    @cached_property
    def facts(self) -> DataFrame:
        return profile_facts(self.profiles, self.country_data, self.feasibility, self.codes)

    @cached_property
    def market_facts(self) -> DataFrame:
        """``facts`` for reports on revenue alone: ratings aren't read."""
        return profile_facts(self.profiles, self.country_data, None, self.codes)

    @cached_property
    def rating_facts(self) -> DataFrame:
        """``facts`` for reports on ratings alone: cells aren't read."""
        return profile_facts(self.profiles, None, self.feasibility, self.codes)

    def replace(self, **kw) -> "Model":
        d = dict(
            profiles=self.profiles,
            country_data=self.country_data,
            feasibility=self.feasibility,
            codes=self.codes,
            rank_strategy=self.rank_strategy,
        )
        d.update(kw)
        return Model(**d)
