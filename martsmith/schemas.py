"""Column lists and Spark schemas of the warehouse tables and marts."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CLIENT_HISTORY_COLUMNS = [
    "client_rk", "effective_from_date", "effective_to_date", "client_name", "client_type_cd",
    "inn", "birth_date", "region_cd", "processed_dttm",
]

# The 13 columns of the deal file, in file order.
DEAL_COLUMNS = [
    "deal_rk", "deal_num", "deal_name", "deal_sum", "client_rk", "agreement_rk", "deal_start_date",
    "department_rk", "product_rk", "deal_type_cd", "effective_from_date", "effective_to_date",
    "account_rk",
]

DEAL_SCHEMA = T.StructType([
    T.StructField("deal_rk", T.LongType()),
    T.StructField("deal_num", T.StringType()),
    T.StructField("deal_name", T.StringType()),
    T.StructField("deal_sum", MONEY),
    T.StructField("client_rk", T.LongType()),
    T.StructField("agreement_rk", T.LongType()),
    T.StructField("deal_start_date", T.DateType()),
    T.StructField("department_rk", T.LongType()),
    T.StructField("product_rk", T.LongType()),
    T.StructField("deal_type_cd", T.StringType()),
    T.StructField("effective_from_date", T.DateType()),
    T.StructField("effective_to_date", T.DateType()),
    T.StructField("account_rk", T.LongType()),
])

# The 4 columns of the product file.
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_rk", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("effective_from_date", T.DateType()),
    T.StructField("effective_to_date", T.DateType()),
])
PRODUCT_COLUMNS = PRODUCT_SCHEMA.fieldNames()

HOLIDAY_COLUMNS = [
    "loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date", "loan_holiday_finish_flg", "loan_holiday_last_possible_date",
]

# The loan-holiday mart, in mart order.
LOAN_MART_SCHEMA = T.StructType([
    T.StructField("deal_rk", T.LongType()),
    T.StructField("effective_from_date", T.DateType()),
    T.StructField("effective_to_date", T.DateType()),
    T.StructField("agreement_rk", T.LongType()),
    T.StructField("client_rk", T.LongType()),
    T.StructField("department_rk", T.LongType()),
    T.StructField("product_rk", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("deal_type_cd", T.StringType()),
    T.StructField("deal_start_date", T.DateType()),
    T.StructField("deal_name", T.StringType()),
    T.StructField("deal_number", T.StringType()),
    T.StructField("deal_sum", MONEY),
    T.StructField("loan_holiday_type_cd", T.StringType()),
    T.StructField("loan_holiday_start_date", T.DateType()),
    T.StructField("loan_holiday_finish_date", T.DateType()),
    T.StructField("loan_holiday_fact_finish_date", T.DateType()),
    T.StructField("loan_holiday_finish_flg", T.BooleanType()),
    T.StructField("loan_holiday_last_possible_date", T.DateType()),
])
LOAN_MART_COLUMNS = LOAN_MART_SCHEMA.fieldNames()

BALANCE_COLUMNS = ["account_rk", "effective_date", "account_in_sum", "account_out_sum", "processed_dttm"]

# The balance turnover mart, in mart order.
TURNOVER_MART_SCHEMA = T.StructType([
    T.StructField("account_rk", T.LongType()),
    T.StructField("currency_name", T.StringType()),
    T.StructField("department_rk", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("account_in_sum", MONEY),
    T.StructField("account_out_sum", MONEY),
])
TURNOVER_MART_COLUMNS = TURNOVER_MART_SCHEMA.fieldNames()

BALANCE_KEY = ["account_rk", "effective_date"]
CLIENT_VERSION_KEY = ["client_rk", "effective_from_date"]
DEAL_VERSION_KEY = ["deal_rk", "effective_from_date"]
PRODUCT_VERSION_KEY = ["product_rk", "effective_from_date"]
