"""URL filtering by host and path, using Bloom filter cascades to avoid a join with the rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
)

from tieout.llm.bloom_cascade import build_cascade
from tieout.llm.frames import bigint_array_literal
from tieout.session import run_concurrently

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence; ties go to
    the longer host, then to block over allow. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    Each URL expands to a few candidate keys, each a host suffix followed by a path prefix. The allowlist and
    blocklist cascades are built over the keys of all pages, so matching is a plain projection
    with no false positives and is unaffected by host skew.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate pages are preserved. A rule
    with a null path covers its whole host; a rule missing its host or verdict is ignored.
    URLs may be any length, extra columns are ignored, and empty input returns no rows.

    Raises:
        ValueError: A rule has an unknown verdict, a slash in its host, or a non-empty path with no leading slash.
    """
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & col("path").rlike(r"^(/|\z)")
    )
    max_labels, path_lengths, invalid_count = rules.agg(
        F.max(size(split("host", r"\."))),
        collect_set(F.length("path")),
        count_if(~is_valid),
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules are not of the form (allow or block, host, /path)"
        )

    def extract_url_part(group: int) -> Column:
        return coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))

    parsed = pages.select(
        "page_id",
        _ascii_lower(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
    )
    parsed = parsed.withColumn(
        "keys", _candidate_rule_keys(max_labels or 1, sorted(path_lengths) or [0])
    )
    candidate_keys = parsed.select(explode_outer("keys.key").alias("key"))

    def match_rules(verdict: str) -> Column:
        rule_keys = rules.filter(col("verdict") == verdict).select(
            concat("host", "path").alias("key")
        )
        cascade = build_cascade(rule_keys, candidate_keys)
        matches = F.filter("keys", lambda candidate: cascade.holds(candidate["key"]))
        return transform(
            matches, lambda candidate: candidate.withField("verdict", lit(verdict))
        )

    best_match = array_max(
        concat(*run_concurrently(pages.sparkSession, match_rules, [ALLOW, BLOCK]))
    )
    return parsed.withColumn("winner", best_match).select(
        "page_id",
        "host",
        "path",
        col("winner.key").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return every rule key that could match ``host`` and ``path``, as structs that sort by precedence."""
    host, path = col("host"), col("path")
    label_counts = sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels)))
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    prefix_lengths = F.filter(
        bigint_array_literal(path_lengths).cast("array<int>"),
        lambda length: length <= F.length(path),
    )

    def build_key(suffix: Column, length: Column) -> Column:
        key = concat(suffix, left(path, length))
        return struct(
            F.length(key).alias("length"),
            F.length(suffix).alias("host_length"),
            key.alias("key"),
        )

    return flatten(
        transform(
            host_suffixes,
            lambda suffix: transform(
                prefix_lengths, lambda length: build_key(suffix, length)
            ),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
