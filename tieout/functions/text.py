"""Normalization and matching for account numbers, names, statement labels and error messages."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring_index,
    trim,
)


def remove_hyphens(account_number: Column | str) -> Column:
    """Remove hyphens from an account number."""
    return replace(account_number, lit("-"), lit(""))


def has_label(text: Column, label: str) -> Column:
    """Return whether ``text`` equals ``label``, ignoring case and trailing spaces but not accents. Never null."""
    # Most lines match the label exactly, so the equality check short-circuits the regex.
    return text.isNotNull() & (
        (text == label) | text.rlike(rf"(?iu)\A{re.escape(label)} *\z")
    )


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Return whether ``text`` contains ``substring``, ignoring case. Never null."""
    return text.isNotNull() & text.rlike(f"(?iu){re.escape(substring)}")


def error_signature(message: Column) -> Column:
    """Normalize an error message to its first line, with numbers masked and spaces collapsed."""
    first_line = substring_index(coalesce(message, lit("")), "\n", 1)
    return trim(regexp_replace(regexp_replace(first_line, "[0-9]+", "#"), " +", " "))
