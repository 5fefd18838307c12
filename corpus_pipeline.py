"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` that processes the full output of
the previous stage. ``sf_dir`` is a data folder as described in ``cardwatch.llm.jobs``. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import jobs
from cardwatch.llm.corpus import store_step
from cardwatch.llm.decontamination import drop_contaminated
from cardwatch.llm.repeats import remove_repeats
from cardwatch.llm.simhash import drop_near_duplicates
from cardwatch.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``sf_dir``.

    Null texts, empty texts and duplicates are kept.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per SimHash cluster. Wordless texts form one cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id.

    Documents that lose every word are dropped. Those without such passages are unchanged.
    """
    return remove_repeats(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, then decode it for an audit digest. Null texts have no tokens."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_passages),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir), name)
    return docs
