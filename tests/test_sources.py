"""Tests for external tables, versioned tables and the shared checkpoint directory."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import to_multiset
from tests.support.rows import ledger_entry, create_df
from tieout import Books, ExternalTable, VersionedTable
from tieout.sources import workspace
from tieout.sources.external import SchemaError
from tieout.sources.schemas import (
    BIGINT,
    BUCKETS_SETTING,
    LEDGER_ENTRIES,
    STATEMENT_LINES,
    STRING,
    TableSchema,
    partition_by_hash,
    columns,
)

NOTES = TableSchema("notes", columns(key=BIGINT, text=STRING), keys=("key",))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_round_trip_preserves_padding_line_breaks_and_nulls(
    spark, tmp_path, file_format
):
    lines = generate_edge_case_tables(seed=2)["statement_lines"] + [
        (1, None, 'a "quoted", back\\slashed\r\ntext', None, None)
    ]
    table = ExternalTable(
        str(tmp_path / "lines"), file_format, columns={"line_type": "description"}
    )
    table.append(create_df(spark, STATEMENT_LINES, lines))
    assert to_multiset(table.read(spark, STATEMENT_LINES)) == to_multiset(lines)


def test_catalog_table_is_created_and_then_appended_to(spark, tmp_path):
    table = ExternalTable(
        table="catalog_notes", options={"path": str(tmp_path / "notes")}
    )
    for key in (1, 2):
        table.append(create_df(spark, NOTES, [(key, "a")]))
    assert to_multiset(
        ExternalTable(table="catalog_notes").read(spark, NOTES)
    ) == to_multiset([(1, "a"), (2, "a")])


def test_read_conforms_names_and_types_and_fills_optional_columns(spark):
    spark.sql(
        "SELECT 7 AS ACCT, DATE'2026-01-05' AS Posted_At, 1Y AS direction, 0.1D + 0.2D AS amount, 'x' AS more"
    ).createOrReplaceTempView("stored_ledger")
    source = ExternalTable(
        table="stored_ledger",
        columns={"account_id": "acct"},
        without=LEDGER_ENTRIES.optional,
    )
    entries = source.read(spark, LEDGER_ENTRIES)
    assert entries.dtypes == create_df(spark, LEDGER_ENTRIES, []).dtypes
    assert to_multiset(entries) == to_multiset(
        [(None, 7, datetime(2026, 1, 5), 1, Decimal("0.30"), None)]
    )


def test_schema_error_lists_all_missing_and_incompatible_columns(spark):
    spark.sql(
        "SELECT 7.5 AS account_id, 1 AS direction, '1,50' AS amount"
    ).createOrReplaceTempView("faulty_ledger")
    with pytest.raises(SchemaError) as exc_info:
        ExternalTable(table="faulty_ledger", without=["entry_id", "posted_at"]).read(
            spark, LEDGER_ENTRIES
        )
    assert str(exc_info.value) == (
        "ledger_entries: column account_id is decimal(2,1), not bigint; column posted_at is missing; "
        "column amount is string, not decimal(18,2); column recorded_at is missing"
    )


@pytest.fixture
def ledger(spark):
    return create_df(
        spark,
        LEDGER_ENTRIES,
        [
            ledger_entry(1, 5, 1, None, recorded=6),
            ledger_entry(1, 5, 1, "1.50", recorded=6),
        ],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_missing_column_raises_on_batch_and_streaming_reads(
    spark, tmp_path, ledger, file_format
):
    table = ExternalTable(str(tmp_path / "ledger_entries.parquet"), file_format)
    table.append(ledger.withColumnRenamed("amount", "value"))
    for read in (table.read, table.read_stream):
        with pytest.raises(
            SchemaError, match="^ledger_entries: column amount is missing$"
        ):
            read(spark, LEDGER_ENTRIES)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_malformed_value_raises_instead_of_becoming_null(
    spark, tmp_path, ledger, file_format
):
    table = ExternalTable(str(tmp_path / "ledger"), file_format)
    table.append(ledger.withColumn("amount", lit("1,50")))
    with pytest.raises(Exception, match="ledger_entries: column amount holds 1,50"):
        table.read(spark, LEDGER_ENTRIES).collect()
    stream = (
        table.read_stream(spark, LEDGER_ENTRIES)
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    with pytest.raises(Exception, match="ledger_entries: column amount holds 1,50"):
        stream.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()


def test_books_from_folder_validates_schema(spark, tmp_path, ledger):
    invalid_df = ledger.drop("amount").withColumn("direction", lit("in"))
    invalid_df.write.parquet(str(tmp_path / "ledger_entries.parquet"))
    with pytest.raises(
        SchemaError,
        match="column direction is string, not int; column amount is missing",
    ):
        Books.from_folder(spark, str(tmp_path)).table(LEDGER_ENTRIES)


def test_unpartitioned_jdbc_ledger_read_is_rejected_before_connecting(spark):
    table = ExternalTable(
        format="jdbc",
        options={"url": "jdbc:none", "dbtable": "t", "numpartitions": "9"},
    )
    with pytest.raises(
        ValueError, match="without partitionColumn, lowerBound, upperBound$"
    ):
        table.read(spark, LEDGER_ENTRIES)


def test_repr_omits_options():
    # Dummy password, not a real credential.
    assert "hunter2" not in repr(
        ExternalTable(format="jdbc", options={"password": "hunter2"})
    )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path / "notes"), NOTES)

    @pytest.fixture
    def notes(self, spark):
        return lambda *rows: create_df(spark, NOTES, list(rows))

    def test_is_empty_before_the_first_load(self, table):
        assert (table.read().columns, table.read().count()) == (["key", "text"], 0)

    def test_upsert_replaces_only_existing_rows_with_matching_keys(self, table, notes):
        table.append(notes((1, "a"), (1, "b"), (2, "c"), (None, "d")))
        table.upsert(notes((1, "e"), (None, "f")))
        table.append(notes((1, "g"), (2, "h")))
        assert to_multiset(table.read()) == to_multiset(
            [(1, "e"), (1, "g"), (2, "c"), (2, "h"), (None, "f")]
        )

    def test_batch_replay_is_idempotent_across_instances_and_later_batches(
        self, spark, table, notes
    ):
        for index in range(3):
            table.upsert(
                notes((1, f"v{index}")), batch=f"in/2026-01-05 12:0{index}.parquet"
            )
        for index in (0, 2):
            VersionedTable(spark, table.path, NOTES).replace(
                notes(), batch=f"in/2026-01-05 12:0{index}.parquet"
            )
        assert to_multiset(table.read()) == to_multiset([(1, "v2")])

    def test_failed_load_is_not_committed_and_can_be_retried(self, table, notes):
        with pytest.raises(Exception, match="stopped"):
            table.replace(
                notes((1, "a")).withColumn(
                    "text", raise_error("stopped").cast("string")
                ),
                batch="first",
            )
        assert not table.holds("first")
        table.replace(notes((1, "a")), batch="first")
        assert to_multiset(table.read()) == to_multiset([(1, "a")])

    def test_replace_preserves_snapshot_isolation(self, table, notes):
        table.append(notes((1, "old")))
        snapshot = table.read()
        table.replace(notes((2, "new")))
        assert (to_multiset(snapshot), to_multiset(table.read())) == (
            to_multiset([(1, "old")]),
            to_multiset([(2, "new")]),
        )

    def test_bucket_count_is_fixed_at_table_creation(
        self, spark, settings, tmp_path, notes
    ):
        schema = replace(NOTES, partition=partition_by_hash("key"))
        VersionedTable(spark, str(tmp_path), schema).replace(
            notes(*[(key, "old") for key in range(40)])
        )
        settings({BUCKETS_SETTING: 3})
        table = VersionedTable(spark, str(tmp_path), schema)
        folders_before = table.folders()
        table.upsert(notes((7, "new")))
        assert (
            len(table.folders().items() - folders_before.items())
            == 1
            < len(folders_before)
        )
        assert to_multiset(table.read()) == to_multiset(
            [(key, "new" if key == 7 else "old") for key in range(40)]
        )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            workspace.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    unscoped_df = workspace.materialize(spark.sql("SELECT DATE'2026-01-05' AS day"))
    with workspace.scratch_scope():
        workspace.materialize(unscoped_df)
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert unscoped_df.first().day == date(2026, 1, 5)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
