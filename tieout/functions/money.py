"""Exact money arithmetic. Amounts stay decimal because any rounding error can change a match result."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tieout.rules import Rules

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return the exact sum of non-null values, or null if there are none."""
    return F.sum(value).cast(TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum of non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value)).cast(TOTAL_TYPE)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def cents(amount: Column) -> Column:
    """Convert a single amount to integer cents."""
    return (amount * 100).cast("bigint")


def is_credit(rules: Rules) -> Column:
    """Return whether a ledger entry increases the balance. A null direction is treated as a debit."""
    return col("direction").eqNullSafe(rules.credit_code)


def signed_amount(rules: Rules) -> Column:
    """Return a ledger entry's amount, negated for debits."""
    amount = col("amount")
    return when(is_credit(rules), amount).otherwise(-amount)


def credits_and_debits(rules: Rules) -> list[Column]:
    """Aggregate ledger entries into ``credits`` and ``debits``. Reversals keep their negative sign."""
    is_credit_entry = is_credit(rules)
    amount = col("amount")
    return [
        sum_or_zero(when(is_credit_entry, amount)).alias("credits"),
        sum_or_zero(when(~is_credit_entry, amount)).alias("debits"),
    ]


def is_within_tolerance(difference: Column, rules: Rules) -> Column:
    """Return whether a bank-minus-ledger difference is within the match tolerance."""
    return difference.between(rules.match_low, rules.match_high)
