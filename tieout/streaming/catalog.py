"""Registry of streaming jobs and their required inputs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.schemas import (
    LEDGER_ENTRIES,
    MANUAL_BALANCES,
    RUN_LOG,
    STATEMENT_LINES,
    TableSchema,
)
from tieout.streaming import balances
from tieout.streaming.live import StreamingTable
from tieout.streaming.outages import JOB_OUTAGES, live_job_outages
from tieout.streaming.report import STREAMING_REPORT, live_account_report
from tieout.streaming.statements import DEDUPLICATED_LINES, live_statement_lines
from tieout.streaming.uncleared import UNCLEARED_ENTRIES, live_uncleared_entries


class StreamingJob(NamedTuple):
    """A streaming job's output schema, builder function, and input feeds in the builder's argument order."""

    schema: TableSchema
    build: Callable[..., StreamingTable]
    feeds: Sequence[TableSchema]
    takes_rules: bool = True
    takes_accounts: bool = False


_JOBS = [
    StreamingJob(
        DEDUPLICATED_LINES, live_statement_lines, [STATEMENT_LINES], takes_rules=False
    ),
    StreamingJob(
        balances.DAILY_NET_MOVEMENT, balances.live_daily_net_movement, [LEDGER_ENTRIES]
    ),
    StreamingJob(
        balances.CURRENT_BALANCE,
        balances.live_current_balance,
        [LEDGER_ENTRIES],
        takes_accounts=True,
    ),
    StreamingJob(
        balances.LATEST_BANK_BALANCE,
        balances.live_latest_bank_balance,
        [STATEMENT_LINES, MANUAL_BALANCES],
    ),
    StreamingJob(
        STREAMING_REPORT,
        live_account_report,
        [LEDGER_ENTRIES, STATEMENT_LINES, MANUAL_BALANCES],
        takes_accounts=True,
    ),
    StreamingJob(
        UNCLEARED_ENTRIES,
        live_uncleared_entries,
        [LEDGER_ENTRIES, STATEMENT_LINES],
        takes_accounts=True,
    ),
    StreamingJob(JOB_OUTAGES, live_job_outages, [RUN_LOG], takes_rules=False),
]
STREAMING_JOBS = {job.schema.name: job for job in _JOBS}


def open_streaming_table(
    name: str, streams: Sequence[DataFrame], books: Books, folder: str, rules: Rules
) -> StreamingTable:
    """Build the named job from its input streams, with tables under ``folder``. ``books`` supplies the account master."""
    job = STREAMING_JOBS[name]
    options = {"rules": rules} if job.takes_rules else {}
    if job.takes_accounts:
        options["accounts"] = books.accounts
    return job.build(*streams, folder=folder, **options)
