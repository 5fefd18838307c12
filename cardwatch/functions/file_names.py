"""Parse the sender folder, file kind and date from the path of a delivered file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

# The two daily workbooks are named <prefix><DDMMYYYY>.xlsx.
PREFIXES = {"transactions": "transactions_", "blacklist": "passports_blacklist_"}

_PENDING_FILE_PATTERN = rf"(?s)\A({'|'.join(PREFIXES.values())})(.{{8}})\.xlsx\z"


def extract_sender_folder(path: Column) -> Column:
    """Return the sender's top-level folder, including for files in subfolders."""
    return substring_index(path, "/", 1)


def extract_file_kind(path: Column) -> Column:
    """Return the ``PREFIXES`` key for a pending workbook, or null for any other file."""
    file_prefix = _extract_name_part(path, 1)
    return coalesce(
        *(when(file_prefix == prefix, kind) for kind, prefix in PREFIXES.items())
    )


def extract_date_stamp(path: Column) -> Column:
    """Return the unvalidated eight-character date stamp from a pending workbook's file name."""
    return _extract_name_part(path, 2)


def parse_date_stamp(date_stamp: Column) -> Column:
    """Parse a DDMMYYYY date stamp, returning null if it is not a valid date."""
    iso_date = regexp_replace(date_stamp, "(..)(..)(....)", "$3-$2-$1")
    return when(
        date_stamp.rlike(r"\A[0-9]{4}(?!0000)[0-9]{4}\z"), iso_date.try_cast("date")
    )


def _extract_name_part(path: Column, group: int) -> Column:
    return regexp_extract(substring_index(path, "/", -1), _PENDING_FILE_PATTERN, group)
