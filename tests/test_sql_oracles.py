"""Each query with a SQL statement of the same result agrees with it on DuckDB.

Run on the regular tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from martsmith.plans import balance_queries as bq
from martsmith.plans import client_queries as cq
from martsmith.plans import loan_queries as lq
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "balance_breaks": (bq.balance_breaks, bq.BALANCE_BREAKS_SQL),
    "opening_balance_repair": (bq.opening_balance_repair, bq.OPENING_BALANCE_REPAIR_SQL),
    "closing_balance_repair": (bq.closing_balance_repair, bq.CLOSING_BALANCE_REPAIR_SQL),
    "balance_repair_sequence": (bq.balance_repair_sequence, bq.BALANCE_REPAIR_SEQUENCE_SQL),
    "balance_repair_ambiguous_keys": (bq.balance_repair_ambiguous_keys, bq.BALANCE_REPAIR_AMBIGUOUS_KEYS_SQL),
    "balance_calendar_gaps": (bq.balance_calendar_gaps, bq.BALANCE_CALENDAR_GAPS_SQL),
    "currency_dict_coverage_holes": (bq.currency_dict_coverage_holes, bq.CURRENCY_DICT_COVERAGE_HOLES_SQL),
    "currency_dict_overlaps": (bq.currency_dict_overlaps, bq.CURRENCY_DICT_OVERLAPS_SQL),
    "client_version_gaps": (cq.client_version_gaps, cq.CLIENT_VERSION_GAPS_SQL),
    "balance_duplicate_keys": (bq.balance_duplicate_keys, bq.BALANCE_DUPLICATE_KEYS_SQL),
    "account_monthly_turnover": (bq.account_monthly_turnover, bq.ACCOUNT_MONTHLY_TURNOVER_SQL),
    "month_end_restatements": (bq.month_end_restatements, bq.MONTH_END_RESTATEMENTS_SQL),
    "balance_turnover_mart": (bq.balance_turnover_mart, bq.BALANCE_TURNOVER_MART_SQL),
    "balance_currency_at_date": (bq.balance_currency_at_date, bq.BALANCE_CURRENCY_AT_DATE_SQL),
    "department_daily_balance_totals": (bq.department_daily_balance_totals, bq.DEPARTMENT_DAILY_BALANCE_TOTALS_SQL),
    "balances_without_account": (bq.balances_without_account, bq.BALANCES_WITHOUT_ACCOUNT_SQL),
    "accounts_repeated_keys": (bq.accounts_repeated_keys, bq.ACCOUNTS_REPEATED_KEYS_SQL),
    "accounts_unknown_currency": (bq.accounts_unknown_currency, bq.ACCOUNTS_UNKNOWN_CURRENCY_SQL),
    "client_duplicate_groups": (cq.client_duplicate_groups, cq.CLIENT_DUPLICATE_GROUPS_SQL),
    "client_duplicate_group_count": (cq.client_duplicate_group_count, cq.CLIENT_DUPLICATE_GROUP_COUNT_SQL),
    "client_rows_purged": (cq.client_rows_purged, cq.CLIENT_ROWS_PURGED_SQL),
    "client_version_overlaps": (cq.client_version_overlaps, cq.CLIENT_VERSION_OVERLAPS_SQL),
    "client_versions_valid_on_date": (cq.client_versions_valid_on_date, cq.CLIENT_VERSIONS_VALID_ON_DATE_SQL),
    "loan_holiday_mart": (lq.loan_holiday_mart, lq.LOAN_HOLIDAY_MART_SQL),
    "loan_holiday_mart_point_in_time": (lq.loan_holiday_mart_point_in_time, lq.LOAN_HOLIDAY_MART_POINT_IN_TIME_SQL),
    "loan_holiday_exposure_by_month": (lq.loan_holiday_exposure_by_month, lq.LOAN_HOLIDAY_EXPOSURE_BY_MONTH_SQL),
    "loan_mart_fanout_by_deal": (lq.loan_mart_fanout_by_deal, lq.LOAN_MART_FANOUT_BY_DEAL_SQL),
    "deal_version_overlaps": (lq.deal_version_overlaps, lq.DEAL_VERSION_OVERLAPS_SQL),
    "deal_version_gaps": (lq.deal_version_gaps, lq.DEAL_VERSION_GAPS_SQL),
    "deal_duplicate_versions": (lq.deal_duplicate_versions, lq.DEAL_DUPLICATE_VERSIONS_SQL),
    "product_duplicate_versions": (lq.product_duplicate_versions, lq.PRODUCT_DUPLICATE_VERSIONS_SQL),
    "deals_without_product": (lq.deals_without_product, lq.DEALS_WITHOUT_PRODUCT_SQL),
    "holidays_without_deal": (lq.holidays_without_deal, lq.HOLIDAYS_WITHOUT_DEAL_SQL),
    "deal_portfolio_by_product": (lq.deal_portfolio_by_product, lq.DEAL_PORTFOLIO_BY_PRODUCT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    query, sql = CASES[name]
    folder = data_dir(scale)
    result = query(spark, folder)
    assert_same_rows(result.collect(), duckdb_rows(folder, sql))
