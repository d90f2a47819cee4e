"""Serving jobs against SQL statements of the same tables, ids included."""

from __future__ import annotations

import pytest

from ledgerspark.plans import serving as S
from tests.sql_check import assert_same_rows

CASES = [
    (S.cost_fact_load, S.COST_FACT_LOAD_SQL),
    (S.sales_fact_load, S.SALES_FACT_LOAD_SQL),
    (S.serving_reload, S.SERVING_RELOAD_SQL),
    (S.wide_report_load, S.WIDE_REPORT_LOAD_SQL),
    (S.serving_id_continuation, S.SERVING_ID_CONTINUATION_SQL),
    (S.served_year_replace, S.SERVED_YEAR_REPLACE_SQL),
    (S.ungrouped_year_load_rejection, S.UNGROUPED_YEAR_LOAD_REJECTION_SQL),
    (S.serving_sql_query, S.SERVING_SQL_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_serving_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
