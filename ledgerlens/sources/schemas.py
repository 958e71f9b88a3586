"""Declared schemas of the general-ledger tables.

Reading with an explicit schema keeps the column types stable across files
and avoids schema inference on every scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(22, 2)

ACCOUNT_CLASSES = T.StructType(
    [
        T.StructField("class_id", T.IntegerType(), True),
        T.StructField("class_name", T.StringType(), True),
    ]
)

ACCOUNT_TYPES = T.StructType(
    [
        T.StructField("type_id", T.IntegerType(), True),
        T.StructField("type_name", T.StringType(), True),
        T.StructField("class_id", T.IntegerType(), True),
    ]
)

LEDGER_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType(), True),
        T.StructField("account_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("type_id", T.IntegerType(), True),
        T.StructField("company_id", T.IntegerType(), True),
    ]
)

DAILY_MOVEMENTS = T.StructType(
    [
        T.StructField("account_id", T.LongType(), True),
        T.StructField("entry_date", T.DateType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

STATEMENT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("requested_by", T.StringType(), True),
        T.StructField("company_id", T.IntegerType(), True),
        T.StructField("date_from", T.StringType(), True),
        T.StructField("date_to", T.StringType(), True),
        T.StructField("fiscal_year", T.StringType(), True),
    ]
)

FISCAL_YEARS = T.StructType(
    [
        T.StructField("fiscal_year_id", T.LongType(), True),
        T.StructField("company_id", T.LongType(), True),
        T.StructField("fiscal_year", T.IntegerType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
    ]
)

CASH_FLOW_TYPES = T.StructType(
    [
        T.StructField("type_id", T.LongType(), True),
        T.StructField("activity", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "account_classes": ACCOUNT_CLASSES,
    "account_types": ACCOUNT_TYPES,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "daily_movements": DAILY_MOVEMENTS,
    "statement_requests": STATEMENT_REQUESTS,
    "fiscal_years": FISCAL_YEARS,
    "cash_flow_types": CASH_FLOW_TYPES,
}
