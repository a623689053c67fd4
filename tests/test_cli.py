"""Tests for the CLI and job configuration loading."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import worked_example
from tests.support.compare import to_multiset
from tests.support.rows import jan, write_tables
from tieout import Books, Rules, VersionedTable
from tieout.cli import main
from tieout.config import JobConfig
from tieout.operators.differences import daily_differences
from tieout.operators.report import account_report
from tieout.sources.schemas import DAILY_BALANCES, RUN_LOG
from tieout.streaming.balances import LATEST_BANK_BALANCE

EXAMPLE_FILE = str(Path(__file__).parents[1] / "examples" / "job.toml")


@pytest.fixture
def config_file(tmp_path):
    path = tmp_path / "job.toml"
    path.write_text(f"""
        rules = {{ match_low = -0.01, fee_accounts = "all" }}
        sources.folder = "{write_tables(tmp_path / "sources", **worked_example.TABLES)}"
        targets = {{ folder = "{tmp_path}/warehouse", job_name = "nightly" }}
        """)
    return str(path)


def test_run_applies_configured_rules_and_can_rerun_from_extract(
    spark, config_file, tmp_path
):
    main(["extract", "--config", config_file])
    main(
        [
            "close",
            f"{tmp_path}/sources/ledger_entries.parquet",
            "--batch",
            "all",
            "--config",
            config_file,
        ]
    )
    for flags in ([], ["--replace-day", "--landed", "--closed-ledger"]):
        main(["run", "--config", config_file, "--as-of", "2026-01-10", *flags])
    main(
        [
            "show",
            "indicator_history",
            "--config",
            config_file,
            "--output",
            f"{tmp_path}/history",
        ]
    )

    assert [row[:3] for row in spark.read.parquet(f"{tmp_path}/history").collect()] == [
        (jan(10), 3, 14)
    ]
    targets = JobConfig.load(config_file).targets(spark)
    assert [row.job_name for row in targets.run_log.read(spark, RUN_LOG).collect()] == [
        "nightly"
    ] * 2
    assert targets.report.read().count() == 14


def test_catalog_tables_expose_only_current_rows_and_declared_columns_after_reruns(
    spark, config_file, tmp_path
):
    for day in ("2026-01-08", "2026-01-10", "2026-01-10"):
        main(["extract", "--config", config_file])
        main(["dashboard", "--config", config_file, "--as-of", day])
        assert spark.table("tieout.account_report").count() == 14
    config = JobConfig.load(config_file)
    sources = Books.from_sources(spark, config.sources)
    rules = config.rules(jan(10))
    expected = {
        "landed_ledger_entries": sources.ledger_entries,
        "account_report": account_report(sources, rules),
        "daily_differences": daily_differences(sources, rules),
    }
    for name, expected_df in expected.items():
        published_df = spark.newSession().table(f"tieout.{name}")
        assert (
            published_df.dtypes
            == spark.read.parquet(*published_df.inputFiles()).dtypes
            == expected_df.dtypes
        )
        assert (
            to_multiset(published_df)
            == to_multiset(spark.table(f"tieout.{name}"))
            == to_multiset(expected_df)
        )
    assert to_multiset(
        spark.table("tieout.indicator_history").select("reference_date")
    ) == to_multiset([(jan(8),), (jan(10),)])


def test_merge_and_live_commands_write_tables_to_warehouse(
    spark, config_file, tmp_path
):
    main(
        [
            "merge",
            f"{tmp_path}/sources/ledger_entries.parquet",
            "--batch",
            "first",
            "--config",
            config_file,
        ]
    )
    main(["live", "latest_bank_balance", "--config", config_file])
    assert (
        VersionedTable.inside(spark, f"{tmp_path}/warehouse", DAILY_BALANCES)
        .read()
        .count()
        == 19
    )
    assert (
        VersionedTable.inside(spark, f"{tmp_path}/warehouse/live", LATEST_BANK_BALANCE)
        .read()
        .count()
        == 17
    )


def test_query_command_writes_result(spark, config_file, tmp_path):
    output = f"{tmp_path}/out"
    main(
        [
            "query",
            "calendar_days",
            "--data",
            f"{tmp_path}/sources",
            "--as-of",
            "2026-01-06",
            "--output",
            output,
        ]
    )
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [(jan(5),), (jan(6),)]
    )


def test_list_command_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_example_config_matches_default_rules_and_reads_secrets_from_env(monkeypatch):
    with pytest.raises(ValueError, match="LEDGER_JDBC_URL is not set"):
        JobConfig.load(EXAMPLE_FILE)
    # Dummy credentials.
    for name, value in {
        "LEDGER_JDBC_URL": "jdbc:none",
        "LEDGER_USER": "reader",
        "LEDGER_PASSWORD": "a$b\\1",
    }.items():
        monkeypatch.setenv(name, value)
    config = JobConfig.load(EXAMPLE_FILE)
    options = config.sources["ledger_entries"].options
    assert (options["password"], options["numPartitions"]) == ("a$b\\1", "200")
    assert config.rules(date(2026, 3, 12)) == Rules(date(2026, 3, 12))
    assert isinstance(config.rule_settings["match_high"], Decimal)
    assert config.spark_settings == {"spark.sql.shuffle.partitions": 2000}


def test_unknown_config_key_is_rejected(tmp_path, capsys):
    (tmp_path / "job.toml").write_text('targets.folder = "x"\nrules.grace = 2')
    with pytest.raises(SystemExit):
        main(["run", "--config", str(tmp_path / "job.toml")])
    assert "unknown settings in [rules]: grace" in capsys.readouterr().err
