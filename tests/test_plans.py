"""Physical plans: partial aggregation, pruning, pushdown and no Python on hot paths."""

from __future__ import annotations

import re

from quotelake.plans import history_jobs, message_jobs, quote_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_latest_per_key_combines_before_one_shuffle(spark, sf001):
    text = _formatted(quote_jobs.latest_per_key(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "partial_max" in text
    assert "Window" not in text


def test_history_filters_reach_the_scan(spark, sf001):
    text = _formatted(history_jobs.history_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(valid_from), IsNotNull(symbol)" in text
    assert "ReadSchema: struct<symbol:string,trade_date:date,close:string,adj_close:string," \
           "valid_from:timestamp,valid_to:timestamp>" in text


def test_message_jobs_read_only_needed_columns(spark, sf001):
    text = _formatted(message_jobs.offset_gap_report(spark, sf001))
    assert "ReadSchema: struct<partition:int,offset:bigint>" in text


def test_gold_has_no_python_udf(spark, sf001):
    for df in (message_jobs.one_batch_gold(spark, sf001),
               quote_jobs.restated_close_diff(spark, sf001),
               quote_jobs.point_in_time_enrich(spark, sf001)):
        text = _formatted(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rank_windows_run_over_distinct_dates(spark, sf001):
    text = _formatted(quote_jobs.rank_by_recency(spark, sf001))
    assert "partial_count" in text
