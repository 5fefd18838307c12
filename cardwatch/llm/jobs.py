"""Predefined corpus jobs, each with the signature ``(spark, data_dir) -> DataFrame``.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<table>.parquet``. Jobs that train a model exclude one fold of IDs from training and flag those
rows as ``held_out``, so the output can also be used for evaluation. Texts and token lists are
reported as SHA-256 digests; call the operators directly to get the full values.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    get,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    split,
)

from cardwatch.llm.bpe import BytePairCodec
from cardwatch.llm.decontamination import measure_contamination
from cardwatch.llm.language import fit_language_model
from cardwatch.llm.lattice import Vocabulary
from cardwatch.llm.licences import scan_licences
from cardwatch.llm.likelihood import score_documents
from cardwatch.llm.neighbours import build_index, search_index
from cardwatch.llm.quality import fit_quality
from cardwatch.llm.repeats import cut_repeats
from cardwatch.llm.sampling import in_fold
from cardwatch.llm.simhash import find_near_duplicate_groups
from cardwatch.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in ``data_dir``, holding out a quarter."""
    train_docs = read(spark, data_dir, "documents").where(~in_fold(4, 2))
    return fit_toxicity(train_docs, _read_labels(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those that the filter would reject."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _predict_labels(
        read(spark, data_dir, "documents"), in_fold(4, 2), score, THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of them from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality(docs.where(~held_out), _read_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, setting ``lang_accepted`` for confident predictions."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = fit_language_model(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id",
        "held_out",
        col("guess.nearest").alias("lang_pred"),
        "guess.score",
        "guess.margin",
        col("guess.lang").alias("lang_accepted"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under subword and word models, holding out a seventh."""
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(PIECES_FILE))
    held_out = in_fold(7, 2)
    scores = score_documents(read(spark, data_dir, "documents"), vocabulary, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = cut_repeats(read(spark, data_dir, "documents"))
    normalized_text = concat_ws(
        " ", array_remove(split("text", r"[\x20\x09-\x0D]"), "")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with the benchmark and the items it matches."""
    overlap = measure_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document and report the line of the first match."""
    return scan_licences(read(spark, data_dir, "documents")).select(
        "doc_id",
        concat_ws(",", "licences").alias("licences"),
        size("findings").cast("long").alias("n_findings"),
        get("findings", 0)["scope"].alias("first_scope"),
        get("findings", 0)["line"].alias("first_line"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return tokenize_documents(read(spark, data_dir, "documents")).drop("token_ids")


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | Path | None = None
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, a count and two audit digests."""
    codec = BytePairCodec.from_file(tokenizer_path or get_tokenizer_path(BPE_FILE))
    encoded = docs.select("doc_id", codec.round_trip("text").alias("both"))
    return encoded.select("doc_id", "both.*").select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose ID is a multiple of 50."""
    vectors = read(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.where(col("vec_id") % 50 == 0), k=5
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _predict_labels(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
