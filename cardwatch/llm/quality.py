"""Score document quality with multiple-instance learning: each document is a bag of passages.

Only whole documents are labelled. The ``attention`` network learns which passages determine the
label, so one bad passage need not be averaged out in a long text. Scoring reads every passage and
requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from cardwatch.llm.attention import GatedAttention
from cardwatch.llm.batches import lengths_to_bounds, lists, make_text_udf
from cardwatch.llm.passages import NUM_FEATURES, encode_passages
from cardwatch.llm.sampling import hash_to_uniform, resolve_labels, sample_texts

SAMPLE_DOCS = 6000
SAMPLE_BYTES = 20 * 2**20


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and per-passage ``attention``.

        A null or empty text is treated as one empty passage and scored normally.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            bag_bounds, feature_batches = encode_passages(texts)
            scores, attention = self.network.judge(feature_batches, bag_bounds)
            fields = [scores, lists(bag_bounds, attention)]
            return pa.StructArray.from_arrays(fields, ["score", "attention"])

        return make_text_udf(
            score_batch, "struct<score double, attention array<double>>"
        )(text)

    def score(self, text: Column | str) -> Column:
        return self.assess(text)["score"]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train on the ``docs`` that have ``labels`` (``doc_id``, ``label``): 1 for good, 0 for bad.

    The network is fitted on a sample of whole texts, capped at ``sample_docs`` documents and
    ``sample_bytes`` in total. Other label values are ignored. With no labels, all texts score 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        bag_bounds, feature_batches = encode_passages(texts)
        return lists(
            bag_bounds * NUM_FEATURES, np.concatenate(list(feature_batches)).ravel()
        )

    sample_df = _limit_to_byte_budget(
        sample_texts(docs, resolve_labels(labels), sample_docs), sample_bytes
    )
    features_col = make_text_udf(extract_features, "array<float>")("text").alias(
        "features"
    )
    table = (
        sample_df.select("doc_id", "label", features_col).toArrow().sort_by("doc_id")
    )
    instances = pc.list_flatten(table["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    bag_bounds = (
        lengths_to_bounds(pc.list_value_length(table["features"]).to_numpy())
        // NUM_FEATURES
    )
    return QualityModel(
        GatedAttention.fit(instances, bag_bounds, table["label"].to_numpy())
    )


def _limit_to_byte_budget(sample: DataFrame, byte_budget: int) -> DataFrame:
    """Greedily select texts that fit the budget from a bounded sample, in pseudo-random order."""
    sizes_df = sample.select(hash_to_uniform("doc_id"), "doc_id", octet_length("text"))
    selected_ids = []
    for _, doc_id, num_bytes in sorted(sizes_df.collect()):
        if num_bytes <= byte_budget:
            byte_budget -= num_bytes
            selected_ids.append(doc_id)
    return sample.where(f"doc_id IN ({', '.join(map(str, selected_ids)) or 'NULL'})")
