"""Commit markers that make a store's batches visible: ``<root>/batch_log/<number>.json``.

At regular intervals, a marker also includes a summary (checkpoint) of all earlier entries. The
current state can therefore be rebuilt from the last few markers, and older ones are read only for
history queries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from cardwatch.sources import files

SUMMARY_INTERVAL = 16


@dataclass(frozen=True)
class LogEntry:
    """A committed batch: its output folders by table name, and metadata for later batches.

    ``last_days`` maps each dated table to the latest date added, in days since the Unix epoch.
    """

    number: int
    label: str
    replaced: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)
    added: dict[str, str] = field(default_factory=dict)
    last_days: dict[str, int] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    summary: dict | None = None


@dataclass
class TableFolders:
    """A table's folders: the latest ``full`` version, if any, and each delta with its max date."""

    full: list[str] = field(default_factory=list)
    buckets: int = 0
    added: dict[str, int | None] = field(default_factory=dict)


@dataclass(frozen=True)
class BatchLog(Sequence[LogEntry]):
    """The first ``length`` entries of a store's log, loaded lazily and cached."""

    spark: SparkSession
    root: str
    length: int
    known: dict[int, LogEntry] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> BatchLog:
        log = cls(spark, root, files.count(spark, f"{root}/batch_log", "[0-9]*.json"))
        has_last, has_next = (
            files.exists(spark, log._marker(len(log) + offset)) for offset in (-1, 0)
        )
        if has_next or (log and not has_last):
            raise RuntimeError(f"The batch log in {root} has a gap")
        return log

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, index: int) -> LogEntry:
        number = range(self.length)[index]
        if number not in self.known:
            text = files.read_text(self.spark, self._marker(number))
            self.known[number] = LogEntry(**json.loads(text))
        return self.known[number]

    def up_to(self, length: int) -> BatchLog:
        return replace(self, length=length)

    def with_draft(self, label: str) -> BatchLog:
        """Return a copy with a draft entry appended, invisible to other readers until published."""
        summary = None
        if self.length % SUMMARY_INTERVAL == 0:
            last_summary, entries = self._since_summary()
            names = {
                *last_summary["tables"],
                *(name for e in entries for name in e.replaced | e.added),
            }
            tables = {name: asdict(self.folders(name)) for name in sorted(names)}
            summary = {"tables": tables, "notes": self.notes()}
        draft = LogEntry(self.length, label, summary=summary)
        return replace(
            self, length=self.length + 1, known=self.known | {draft.number: draft}
        )

    def publish_draft(self) -> None:
        files.publish(
            self.spark, self._marker(self.length - 1), json.dumps(asdict(self[-1]))
        )

    def folders(self, table_name: str) -> TableFolders:
        summary, entries = self._since_summary()
        folders = TableFolders(**deepcopy(summary["tables"].get(table_name, {})))
        for entry in entries:
            if table_name in entry.replaced:
                folders = TableFolders(
                    [entry.replaced[table_name]], entry.buckets.get(table_name, 0)
                )
            elif table_name in entry.added:
                folders.added[entry.added[table_name]] = entry.last_days.get(table_name)
        return folders

    def notes(self) -> dict[str, str]:
        """Return the latest value of each metadata key across all batches."""
        summary, entries = self._since_summary()
        return summary["notes"] | {
            key: value for e in entries for key, value in e.notes.items()
        }

    def _since_summary(self) -> tuple[dict, list[LogEntry]]:
        entries: list[LogEntry] = []
        for entry in reversed(self):
            entries.insert(0, entry)
            if entry.summary:
                return entry.summary, entries
        return {"tables": {}, "notes": {}}, entries

    def _marker(self, number: int) -> str:
        return f"{self.root}/batch_log/{number:06}.json"
