"""The ledger tracks completed business dates and routes so that later runs can skip them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.operators.documents import REQUEST_KEY
from crossdock.sources.store import AppendTable, Commit
from crossdock.sync.outbox import KEY_SCHEMA, Outbox

_OUTBOX_OFFSET_PREFIX = "through-outbox-"


class Ledger:
    """An append-only table with one row per completed request and the run that completed it.

    Dates and routes that produced no request are also recorded, with the digest of that date's receipts, so they
    are not planned again until a new receipt arrives for that date.
    """

    def __init__(self, spark: SparkSession, path: str, outbox: Outbox) -> None:
        self.outbox = outbox
        self.table = AppendTable(spark, path, KEY_SCHEMA)

    def read(self) -> DataFrame:
        return _get_request_entries(self.table.read())

    def is_blank(self) -> bool:
        return not self.table.latest() and not self.outbox.table.latest()

    def finished(self) -> DataFrame:
        """Return completed requests, including any that an interrupted run wrote but did not record. Read-only."""
        return _get_request_entries(self._entries())

    def planned(self) -> DataFrame:
        """Return the dates and routes planned by runs on this outbox, whether or not they produced a request."""
        return (
            self._entries().dropna(subset="line_count").select(*REQUEST_KEY).distinct()
        )

    def still_due(self, keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
        """Drop `keys` in the date range that have a request or were recorded as empty with the same `receipts` digest."""
        entries = (
            self._entries()
            .where(F.col("business_date").between(start_date, end_date))
            .alias("done")
        )
        key_conditions = [
            F.col(f"keys.{name}") == F.col(f"done.{name}") for name in REQUEST_KEY
        ]
        is_complete = _has_request() | (
            F.col("keys.receipts") == F.col("done.receipts")
        )
        return keys.alias("keys").join(
            entries, [*key_conditions, is_complete], "left_anti"
        )

    def record(self) -> None:
        """Append the keys of all outbox commits that are not in the ledger yet.

        Keys are read back from the outbox, so a key is never recorded before its request exists, and requests left
        unrecorded by an interrupted run are recovered instead of duplicated.
        """
        if unrecorded_commits := self._unrecorded():
            self.table.append(
                self.outbox.keys(unrecorded_commits),
                f"{_OUTBOX_OFFSET_PREFIX}{unrecorded_commits[-1].number}",
            )

    def adopt(self, successful_runs: DataFrame) -> None:
        """Import the dates and routes synced by runs that this ledger did not track."""
        synced_keys = successful_runs.groupBy(*REQUEST_KEY).agg(
            F.min("run_id").alias("run_id")
        )
        new_entries = synced_keys.join(self.finished(), list(REQUEST_KEY), "left_anti")
        self.table.append(new_entries.to(KEY_SCHEMA), "history")

    def _entries(self) -> DataFrame:
        unrecorded_commits = self._unrecorded()
        return (
            self.table.read().union(self.outbox.keys(unrecorded_commits))
            if unrecorded_commits
            else self.table.read()
        )

    def _unrecorded(self) -> list[Commit]:
        labels = (
            commit.label
            for commit in self.table.commits()
            if commit.label.startswith(_OUTBOX_OFFSET_PREFIX)
        )
        last_offset = max(
            (int(label.removeprefix(_OUTBOX_OFFSET_PREFIX)) for label in labels),
            default=0,
        )
        return [
            commit
            for commit in self.outbox.table.commits()
            if commit.number > last_offset
        ]


def _has_request() -> Column:
    """Check whether an entry has a request. Null-safe because externally created requests have no `line_count`."""
    return ~F.col("line_count").eqNullSafe(0)


def _get_request_entries(entries: DataFrame) -> DataFrame:
    return entries.where(_has_request()).select(*REQUEST_KEY, "run_id")
