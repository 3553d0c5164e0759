"""Integrity checks: declared keys, foreign keys and column rules, as jobs returning violations.

Parquet tables do not enforce primary keys, foreign keys or NOT NULL, so
these run after loads.  A clean pipeline gives empty results (or zero
counts); planted violations show up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.model import MAX_COUNTRY_HUB, MAX_COUNTRY_STAGING
from payvault.operators.spread import spread
from payvault.plans import vault
from payvault.session import run_dir, use_utc
from payvault.sources.tables import read_table

# Declared unique keys of the landing, ledger and staging tables.
DECLARED_KEYS = (
    ("landing_messages", "id"),
    ("load_progress", "id"),
    ("load_progress", "workflow_key"),
    ("stg_transactions", "id"),
    ("stg_currencies", "id"),
)

# Primary hash keys of the vault tables.
VAULT_KEYS = (
    ("h_accounts", "hk_account_pk"),
    ("h_countries", "hk_country_pk"),
    ("h_transactions", "hk_transaction_pk"),
    ("h_currencies", "hk_currency_pk"),
    ("l_transaction_account", "hk_l_transaction_account_pk"),
    ("l_transaction_country", "hk_l_transaction_country_pk"),
    ("l_transaction_currency", "hk_l_transaction_currency_pk"),
)

# Foreign keys of links and satellites: (child, column, hub, hub key).
FOREIGN_KEYS = (
    ("l_transaction_account", "hk_transaction_id", "h_transactions", "hk_transaction_pk"),
    ("l_transaction_account", "hk_account_from_id", "h_accounts", "hk_account_pk"),
    ("l_transaction_account", "hk_account_to_id", "h_accounts", "hk_account_pk"),
    ("l_transaction_country", "hk_transaction_id", "h_transactions", "hk_transaction_pk"),
    ("l_transaction_country", "hk_country_id", "h_countries", "hk_country_pk"),
    ("l_transaction_currency", "hk_transaction_id", "h_transactions", "hk_transaction_pk"),
    ("l_transaction_currency", "hk_currency_id", "h_currencies", "hk_currency_pk"),
    ("s_transaction_status", "hk_h_transaction", "h_transactions", "hk_transaction_pk"),
    ("s_currency_div", "hk_h_currency", "h_currencies", "hk_currency_pk"),
    ("s_currency_div", "hk_h_currency_with", "h_currencies", "hk_currency_pk"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Values of ``key`` held by more than one row (null counts as a value)."""
    return (
        spread(table.select(key), key)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            "n",
        )
    )


def check_unique(tables: dict[str, DataFrame], keys=DECLARED_KEYS) -> DataFrame:
    return _union([repeated_keys(tables[t], t, k) for t, k in keys if t in tables])


def check_references(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Child rows whose foreign key has no hub row, counted per key value.

    Children are first reduced to their distinct key values with counts, so
    the anti join touches one row per key, never the full child table.
    """
    parts = []
    for child, col, hub, pk in foreign_keys:
        counts = tables[child].groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
        missing = counts.join(tables[hub].select(F.col(pk).alias("key_value")), "key_value", "left_anti")
        parts.append(missing.select(F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"), "key_value", "n"))
    return _union(parts)


def column_violations(table: DataFrame, table_name: str, length_rules: dict[str, dict[str, int]]) -> DataFrame:
    """One row per (column, rule): 'null' for every column plus 'longer_than_<n>' rules.

    One aggregation of conditional counts over the table, then unpivoted.
    """
    rules = []
    for c in table.columns:
        rules.append((c, "null", F.count_if(F.col(c).isNull())))
        for rule, limit in length_rules.get(c, {}).items():
            rules.append((c, rule, F.count_if(F.length(F.col(c)) > limit)))
    aggs = [expr.alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)]
    counts = table.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
                for i, (c, rule, _) in enumerate(rules)
            ]
        )
    ).alias("v")
    return counts.select(stacked).select(
        F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", F.col("v.violations").cast("long")
    )


def check_columns(transactions: DataFrame, currencies: DataFrame) -> DataFrame:
    tx_rules = {"country": {f"longer_than_{MAX_COUNTRY_STAGING}": MAX_COUNTRY_STAGING, f"longer_than_{MAX_COUNTRY_HUB}": MAX_COUNTRY_HUB}}
    cur_rules = {"currency_code": {"longer_than_3": 3}, "currency_code_with": {"longer_than_3": 3}}
    return column_violations(transactions, "stg_transactions", tx_rules).unionByName(
        column_violations(currencies, "stg_currencies", cur_rules)
    )


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: read_table(spark, data_dir, name) for name in ("landing_messages", "load_progress", "stg_transactions", "stg_currencies")}


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys of landing, ledger and staging, plus the hash keys of a vault loaded from staging."""
    tables = _all_tables(spark, data_dir)
    tables.update(vault.built(spark, tables["stg_transactions"], tables["stg_currencies"], run_dir(spark, "vault")))
    return check_unique(tables, DECLARED_KEYS + VAULT_KEYS)


def check_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys of a vault that is loaded once from staging."""
    tables = _all_tables(spark, data_dir)
    return check_references(vault.built(spark, tables["stg_transactions"], tables["stg_currencies"], run_dir(spark, "vault")))


def check_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _all_tables(spark, data_dir)
    return check_columns(tables["stg_transactions"], tables["stg_currencies"])
