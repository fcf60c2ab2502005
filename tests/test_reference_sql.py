"""Each batch job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quotelake.plans import csv_jobs, history_jobs, message_jobs, price_reports, quote_jobs
from tests.compare import assert_same


def _pairs():
    out = []
    for module in (quote_jobs, history_jobs, message_jobs, csv_jobs, price_reports):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(module, job):
                    out.append(pytest.param(getattr(module, job), getattr(module, name), id=job))
    return out


PAIRS = _pairs()
# Means of prices often lie halfway between two numbers of six decimals.
DECIMALS = {price_reports.index_trend_report: 9}


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, DECIMALS.get(job, 6))


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_reference_at_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, DECIMALS.get(job, 6))


def test_csv_to_gold_reference_matches_library(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/quote_csv_lines.parquet")
    assert_same(csv_jobs.gold_from_lines(lines), csv_jobs.CSV_TO_GOLD_ONE_BATCH_SQL, sf001)
