"""Licence detection by hashing normalised text, in pure Spark SQL.

Normalisation follows the SPDX matching guidelines. It ignores case, whitespace, punctuation,
comment markers, list numbering and copyright lines, and maps equivalent spellings to a canonical
one. Any other difference in wording prevents a match.

Each document is matched as a whole, by paragraph and by line, since a notice usually takes one of
those forms. The lookup is a hash join on SHA-256 digests, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    printf,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cardwatch.llm import licence_texts
from cardwatch.llm.corpus import ROW_KEY, join_lookup, row_key
from cardwatch.schemas import TEXT, schema_of
from cardwatch.sources.tables import literal_table

# Maps spelling variants that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"^[^\p{L}\p{N}\n(©]*+"
_YEAR = r"\d{4}|[<\[{](?:year|yyyy)"
_COPYRIGHT_LINE = (
    rf"(?:copyright[ \t:]*+(?:\(c\)|©|{_YEAR})|©|\(c\)[ \t]*+(?:copyright|{_YEAR})).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:\d|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED = rf"(?md){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER}(?!\d))"
_CATALOGUE_SCHEMA = schema_of(licence=TEXT, text=TEXT)


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` rows for common short licences and notices for many more."""
    template = explode(lit(licence_texts.notice_templates())).alias("template")
    aliases_df = literal_table(spark, _CATALOGUE_SCHEMA, licence_texts.names()).select(
        "*", template
    )
    notices_df = aliases_df.select("licence", printf("template", "text").alias("text"))
    return literal_table(spark, _CATALOGUE_SCHEMA, licence_texts.texts()).union(
        notices_df
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from text files named after their licences, as published by SPDX."""
    name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(directory, wholetext=True)
        .select(name, "value")
        .toDF(*_CATALOGUE_SCHEMA.names)
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licences`` detected in it, and their ``findings``.

    A finding has a ``licence``, a ``scope`` (document, paragraph or line) and a starting ``line``
    number. Only the widest scope is reported for the same span of text. ``catalogue`` has the
    columns ``licence`` and ``text``, and defaults to the standard catalogue. A text listed under
    two licences matches both. Entries that are null or have no words never match, nor do null or
    empty documents. Duplicate input rows are preserved.
    """
    if catalogue is None:
        catalogue = build_standard_catalogue(docs.sparkSession)
    digest = _digest(_normalize_lines(col("text"))).alias("digest")
    lookup_df = (
        catalogue.where(isnotnull("licence")).select("licence", digest).distinct()
    )
    matches_df = join_lookup(_extract_candidates(docs), lookup_df, ["digest"])
    findings = sort_array(collect_set(struct("line", "scope", "licence")))
    findings_df = matches_df.groupBy(*ROW_KEY).agg(findings.alias("findings"))
    result_df = docs.select(*row_key(), "doc_id").join(findings_df, ROW_KEY, "left")
    result_df = result_df.withColumn("findings", coalesce("findings", array()))
    licences = sort_array(array_distinct("findings.licence"))
    return result_df.select("doc_id", licences.alias("licences"), "findings")


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return the ``scope``, starting ``line`` and ``digest`` of each non-empty span to match."""

    def has_text(line: Column) -> Column:
        return coalesce(get("lines", line - 1) != "", lit(False))

    def build_span(scope: str, first: Column, last: Column) -> Column:
        digest = _digest(F.slice("lines", first, last - first + 1))
        return struct(
            lit(scope).alias("scope"), first.alias("line"), digest.alias("digest")
        )

    df = docs.select(*row_key(), _normalize_lines(col("text")).alias("lines"))
    df = df.withColumn("numbers", F.filter(sequence(lit(1), size("lines")), has_text))
    df = df.withColumns(
        {
            "firsts": F.filter("numbers", lambda line: ~has_text(line - 1)),
            "lasts": F.filter("numbers", lambda line: ~has_text(line + 1)),
        }
    )
    document = transform(
        F.slice("numbers", 1, 1), lambda n: build_span("document", n, size("lines"))
    )
    paragraphs = zip_with(
        "firsts", "lasts", lambda first, last: build_span("paragraph", first, last)
    )
    paragraphs = when(size("firsts") > 1, paragraphs).otherwise(array())
    non_isolated_lines = F.filter(
        "numbers", lambda line: has_text(line - 1) | has_text(line + 1)
    )
    lines = transform(non_isolated_lines, lambda line: build_span("line", line, line))
    return df.select(*ROW_KEY, inline(concat(document, paragraphs, lines)))


def _normalize_lines(text: Column) -> Column:
    """Split text into lines of lowercase letters and digits only, using canonical spellings."""
    variants, canonical_forms = map(list, zip(*EQUIVALENT_SPELLINGS.items()))
    spelling_map = map_from_arrays(lit(variants), lit(canonical_forms))

    def normalize_word(word: Column) -> Column:
        return when(word.isin(variants), spelling_map[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        return concat_ws("", transform(split(line, r"[^\p{L}\p{N}]+"), normalize_word))

    unix_text = regexp_replace(lower(text), r"\r\n?", "\n")
    cleaned = replace(regexp_replace(unix_text, _IGNORED, ""), lit("&"), lit(" and "))
    return transform(split(coalesce(cleaned, lit("")), "\n"), normalize_line)


def _digest(lines: Column) -> Column:
    text = replace(concat_ws("", lines), lit("copyrightowner"), lit("copyrightholder"))
    return sha2(text, 256)
