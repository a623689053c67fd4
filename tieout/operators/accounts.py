"""Account master lookups and filters.

Entries and statement lines are booked to an internal ``account_id``; the bank uses only the
``account_number``, which sub-accounts share. Balances accumulate per id and are reconciled per account number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    rtrim,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tieout.functions.dates import posting_day
from tieout.functions.text import contains_ignore_case, remove_hyphens
from tieout.operators.skew import join_summary
from tieout.rules import Rules


def _trimmed_account_number() -> Column:
    return rtrim("account_number").alias("account_number")


def is_investment(rules: Rules) -> Column:
    """Return whether the account name marks it as an investment account."""
    return contains_ignore_case(col("account_name"), rules.investment_marker)


def account_numbers(accounts: DataFrame) -> DataFrame:
    """Return each ``account_id`` with its right-trimmed, nullable ``account_number``."""
    return accounts.select("account_id", _trimmed_account_number())


def account_master_checksum(accounts: DataFrame) -> str:
    """Return a checksum string that changes when an account is added, removed, renumbered or renamed."""
    row_hash = xxhash64(
        to_json(struct("account_id", _trimmed_account_number(), "account_name"))
    )
    count, checksum = accounts.agg(F.count("*"), bit_xor(row_hash)).first()
    return f"{count} accounts with checksum {checksum}"


def join_account_number(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_number`` after ``account_id``, dropping rows whose id is not in the account master."""
    return account_numbers(accounts).join(rows, "account_id")


def attach_number(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Like :func:`join_account_number`, but also drop rows with a null account number."""
    return join_account_number(rows, accounts.filter("account_number IS NOT NULL"))


def find_accounts_with_same_number(accounts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return accounts that share an account number with any ``account_id`` in ``rows``."""
    numbers = (
        join_account_number(rows.select("account_id"), accounts)
        .select("account_number")
        .distinct()
    )
    return join_summary(
        accounts.withColumn("account_number", _trimmed_account_number()),
        numbers,
        ["account_number"],
    )


def reportable_names(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return the number and name of reportable accounts: non-investment accounts where neither is null."""
    reportable = accounts.dropna(subset=["account_number", "account_name"]).filter(
        ~is_investment(rules)
    )
    return reportable.select(_trimmed_account_number(), "account_name")


def filter_reportable(rows: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows whose account number has at least one reportable name."""
    numbers = reportable_names(accounts, rules).select("account_number").distinct()
    return rows.join(numbers, "account_number", "left_semi")


def active_accounts(entries: DataFrame, accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return the id and hyphen-free number of accounts with an entry since ``rules.active_since``.

    Entries whose id is not in the account master produce a single all-null row.
    """
    recent_entries = entries.filter(posting_day() >= rules.active_since)
    active_ids = recent_entries.select(col("account_id").alias("booked_id")).distinct()
    return (
        active_ids.join(
            account_numbers(accounts), col("booked_id") == col("account_id"), "left"
        )
        .select("account_id", remove_hyphens("account_number").alias("account_number"))
        .distinct()
    )


def account_number_collisions(accounts: DataFrame) -> DataFrame:
    """Find account numbers with inconsistent hyphenation in the master, whose variants reconcile separately."""
    variant_counts = (
        accounts.filter("account_number IS NOT NULL")
        .groupBy(_trimmed_account_number())
        .count()
    )
    return (
        variant_counts.groupBy(remove_hyphens("account_number").alias("bare_number"))
        .agg(
            sort_array(collect_list("account_number")).alias("spellings"),
            F.sum("count").alias("account_ids"),
        )
        .filter(size("spellings") > 1)
    )
