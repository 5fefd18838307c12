"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score words fingerprint first label block digest doc_rank text_hash cut kept copy spans"
).split()


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne tu ra se po di fa gu be"
) -> str:
    rng, parts = Random(str(seed)), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ids and texts, with extra columns to expose name collisions."""
    docs = make_df(spark, "doc_id LONG, text STRING", rows)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, very long texts and words, repeated rows, a shared id and rare characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, generate_text("long", 30_000)),
        (904, "x" * 20_000),
        *[(905, generate_text("repeated", 40))] * 2,
        (906, generate_text("one of two", 40)),
        (906, generate_text("two of two", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
        (-907, "İSTANBUL ΣΊΣΥΦΟΣ a b c d \x00 \x1c e\x85f 漢字 \U0001f600 KK 12 345"),
    ]


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()
