"""Each ledger job against its SQL statement of the same result, over the sample tables."""

from __future__ import annotations

import pytest

from ledgerspark.plans import reports as R
from tests.sql_check import assert_same_rows

CASES = [
    (R.ledger_clean, R.LEDGER_CLEAN_SQL),
    (R.cost_fact, R.COST_FACT_SQL),
    (R.sales_fact, R.SALES_FACT_SQL),
    (R.month_report_march, R.MONTH_REPORT_MARCH_SQL),
    (R.calendar_periods, R.CALENDAR_PERIODS_SQL),
    (R.period_keys, R.PERIOD_KEYS_SQL),
    (R.cost_to_sales_by_territory_month, R.COST_TO_SALES_BY_TERRITORY_MONTH_SQL),
    (R.cost_to_sales_by_unit_month, R.COST_TO_SALES_BY_UNIT_MONTH_SQL),
    (R.cost_to_sales_by_year_territory, R.COST_TO_SALES_BY_YEAR_TERRITORY_SQL),
    (R.cost_share_by_line, R.COST_SHARE_BY_LINE_SQL),
    (R.cost_to_sales_by_line_territory_month, R.COST_TO_SALES_BY_LINE_TERRITORY_MONTH_SQL),
    (R.cost_to_sales_grand, R.COST_TO_SALES_GRAND_SQL),
    (R.sales_without_cost_periods, R.SALES_WITHOUT_COST_PERIODS_SQL),
    (R.ledger_report_wide, R.LEDGER_REPORT_WIDE_SQL),
    (R.ledger_report_long, R.LEDGER_REPORT_LONG_SQL),
    (R.monthly_totals, R.MONTHLY_TOTALS_SQL),
    (R.quarterly_totals, R.QUARTERLY_TOTALS_SQL),
    (R.annual_total, R.ANNUAL_TOTAL_SQL),
    (R.grand_totals, R.GRAND_TOTALS_SQL),
    (R.filtered_report_compare, R.FILTERED_REPORT_COMPARE_SQL),
    (R.cost_breakdown_by_account, R.COST_BREAKDOWN_BY_ACCOUNT_SQL),
    (R.sales_by_territory_year, R.SALES_BY_TERRITORY_YEAR_SQL),
    (R.ledger_duplicate_audit, R.LEDGER_DUPLICATE_AUDIT_SQL),
    (R.quarter_consistency_check, R.QUARTER_CONSISTENCY_CHECK_SQL),
    (R.budget_exclusion_audit, R.BUDGET_EXCLUSION_AUDIT_SQL),
    (R.label_variant_audit, R.LABEL_VARIANT_AUDIT_SQL),
    (R.fold_change_audit, R.FOLD_CHANGE_AUDIT_SQL),
    (R.serving_duplicate_audit, R.SERVING_DUPLICATE_AUDIT_SQL),
    (R.period_dates, R.PERIOD_DATES_SQL),
    (R.cost_share_change_by_line, R.COST_SHARE_CHANGE_BY_LINE_SQL),
    (R.budget_variance_by_line, R.BUDGET_VARIANCE_BY_LINE_SQL),
    (R.cost_growth_drivers, R.COST_GROWTH_DRIVERS_SQL),
    (R.cost_to_sales_cube, R.COST_TO_SALES_CUBE_SQL),
    (R.account_statement, R.ACCOUNT_STATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)
