"""Table and message specifications shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Currency every turnover is converted into.
REPORTING_CURRENCY = "420"

# Constant written to the load_src audit column of every vault row.
LOAD_SRC = "kafka-pg"

# Message types routed to staging (exact, case-sensitive match).
TRANSACTION = "TRANSACTION"
CURRENCY = "CURRENCY"
STAGED_TYPES = (TRANSACTION, CURRENCY)

# Reject reasons, in the order in which they are tested: the first one that
# applies is recorded.
KEY_MISMATCH = "key_mismatch"
NULL_VALUE = "null_value"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
MALFORMED_RECORD = "malformed_record"
REJECT_REASONS = (KEY_MISMATCH, NULL_VALUE, BAD_VALUE, TOO_LONG)

# Longest country text in staging, and in the country hub.
MAX_COUNTRY_STAGING = 300
MAX_COUNTRY_HUB = 200

# Payload keys of a transaction message, in the bulk loader's field order.
TRANSACTION_FIELDS = (
    "amount",
    "status",
    "country",
    "operation_id",
    "currency_code",
    "transaction_dt",
    "transaction_type",
    "account_number_to",
    "account_number_from",
)

# Payload keys of a rate message, in the bulk loader's field order.
CURRENCY_FIELDS = ("date_update", "currency_code", "currency_with_div", "currency_code_with")

# Statuses with a business meaning in the mart and reports.
STATUS_DONE = "done"
STATUS_QUEUED = "queued"
STATUS_IN_PROGRESS = "in_progress"
STATUS_CHARGEBACK = "chargeback"

# The message topic as a Kafka source (or its file-based stand-in) delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The envelope carried in each topic record's value.  sent_dttm stays text
# here: it is validated against its pattern before it is typed.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sent_dttm", T.StringType()),
        T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sent_dttm", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STG_TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_dt", T.TimestampType()),
    ]
)

STG_CURRENCIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("currency_code_with", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("currency_with_div", T.DecimalType(18, 8)),
        T.StructField("date_update", T.TimestampType()),
    ]
)

LOAD_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("workflow_key", T.StringType()),
        T.StructField("workflow_settings", T.StringType()),
    ]
)

COPY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATE_TYPE = T.DecimalType(18, 8)

TABLE_SCHEMAS = {
    "topic_records": TOPIC_SCHEMA,
    "landing_messages": LANDING_SCHEMA,
    "stg_transactions": STG_TRANSACTIONS_SCHEMA,
    "stg_currencies": STG_CURRENCIES_SCHEMA,
    "load_progress": LOAD_PROGRESS_SCHEMA,
    "copy_lines": COPY_LINES_SCHEMA,
}


@dataclass(frozen=True)
class HubSpec:
    """An insert-only hub: hash key column and business key column."""

    table: str
    hash_key: str
    business_key: str


H_ACCOUNTS = HubSpec("h_accounts", "hk_account_pk", "account_number")
H_COUNTRIES = HubSpec("h_countries", "hk_country_pk", "country_name")
H_TRANSACTIONS = HubSpec("h_transactions", "hk_transaction_pk", "operation_id")
H_CURRENCIES = HubSpec("h_currencies", "hk_currency_pk", "currency_code")

VAULT_TABLES = (
    "h_accounts",
    "h_countries",
    "h_transactions",
    "h_currencies",
    "l_transaction_account",
    "l_transaction_country",
    "l_transaction_currency",
    "s_transaction_status",
    "s_currency_div",
)
