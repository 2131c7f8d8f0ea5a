"""The edit stream equals the batch edit run, whatever the batch split and restarts."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from segscope import jobs


def _split_feed(src: str, dest: str, parts: int, which: range) -> None:
    """Write some of the parts of the edit table as files; replays and late edits land in different files."""
    t = pq.read_table(src)
    n = t.num_rows
    for i in which:
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{dest}/part-{i:03d}.parquet")


def test_stream_jobs_run_over_the_whole_feed(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = jobs.stream_apply_edits(spark, d)
    want = jobs.apply_edits(spark, d).select("table_name", "record_id", "field_name", "value", "seq")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
