"""Load a deployment's sources, targets and rules from a TOML file. See ``examples/job.toml``."""

import os
import re
import tomllib
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from typing import Any, Self

from pyspark.sql import SparkSession

from tieout.plans.daily_run import RunTargets
from tieout.rules import Rules
from tieout.sources.books import get_parquet_sources
from tieout.sources.external import ExternalTable
from tieout.sources.schemas import ACCOUNT_REPORT, SOURCE_SCHEMAS
from tieout.sources.versioned import VersionedTable

_EXTERNAL_TARGETS = ("history", "run_log")


@dataclass(frozen=True)
class JobConfig:
    """Job settings parsed from a configuration file.

    Attributes:
        sources: Source table locations, keyed by table name.
        warehouse: The root directory of all tables managed by the jobs.
        database: The catalog database that exposes published tables to downstream consumers.
        rule_settings: Overrides for the ``Rules`` defaults.
        target_settings: Overrides for the ``RunTargets`` defaults.
        spark_settings: Session settings that add to or override the recommended ones.
    """

    sources: dict[str, ExternalTable]
    warehouse: str
    database: str
    rule_settings: dict[str, Any]
    target_settings: dict[str, Any]
    spark_settings: dict[str, Any]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a TOML file, expanding ``${NAME}`` environment variables in table options."""
        with open(path, "rb") as file:
            settings = tomllib.load(file, parse_float=Decimal)
        sources = settings.get("sources", {})
        targets = settings.get("targets", {})
        _reject_unknown_settings(
            settings, "the file", "sources", "targets", "rules", "spark"
        )
        _reject_unknown_settings(
            sources, "[sources]", "folder", *[schema.name for schema in SOURCE_SCHEMAS]
        )
        _reject_unknown_settings(
            targets,
            "[targets]",
            "folder",
            "database",
            "job_name",
            "contact",
            *_EXTERNAL_TARGETS,
        )
        if "folder" not in targets:
            raise ValueError("[targets] needs a folder")

        parquet_sources = (
            get_parquet_sources(sources.pop("folder")) if "folder" in sources else {}
        )
        return cls(
            sources=parquet_sources
            | {name: _parse_external_table(table) for name, table in sources.items()},
            warehouse=targets.pop("folder"),
            database=targets.pop("database", "tieout"),
            rule_settings=_parse_rule_settings(settings.get("rules", {})),
            target_settings={
                k: _parse_external_table(v) if k in _EXTERNAL_TARGETS else v
                for k, v in targets.items()
            },
            spark_settings=settings.get("spark", {}),
        )

    @property
    def landing(self) -> str:
        """The landing directory for source extracts."""
        return f"{self.warehouse}/landing"

    def rules(self, as_of: date) -> Rules:
        """Return the configured rules for the given as-of date."""
        return Rules(as_of, **self.rule_settings)

    def targets(self, spark: SparkSession) -> RunTargets:
        """Return the daily job's targets, defaulting to tables in the warehouse directory."""
        report_table = VersionedTable.inside(
            spark, self.warehouse, ACCOUNT_REPORT, self.database
        )
        default_targets = RunTargets.inside(
            spark, self.warehouse, database=self.database
        )
        return replace(default_targets, report=report_table, **self.target_settings)


def _reject_unknown_settings(
    section: dict[str, Any], section_name: str, *allowed_keys: str
) -> None:
    if unknown_keys := sorted(section.keys() - set(allowed_keys)):
        raise ValueError(
            f"unknown settings in {section_name}: {', '.join(unknown_keys)}"
        )


def _parse_external_table(section: dict[str, Any]) -> ExternalTable:
    options = {
        key: re.sub(r"\$\{(\w+)}", _resolve_env_var, str(value))
        for key, value in section.get("options", {}).items()
    }
    return ExternalTable(**{**section, "options": options})


def _resolve_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise ValueError(f"the environment variable {mention[1]} is not set")
    return os.environ[mention[1]]


def _parse_rule_settings(section: dict[str, Any]) -> dict[str, Any]:
    _reject_unknown_settings(
        section, "[rules]", *(Rules.__dataclass_fields__.keys() - {"as_of"})
    )
    if "fee_accounts" not in section:
        return section
    fee_accounts = section["fee_accounts"]
    return {
        **section,
        "fee_accounts": None if fee_accounts == "all" else frozenset(fee_accounts),
    }
