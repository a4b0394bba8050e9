"""Document quality classification using attention-based multiple-instance learning.

Each document is a bag of passages with a single document-level label. The network learns which
passages determine the label, so a few bad ones can give a low score to a long text that is fine on
average. Training uses a bounded sample; scoring covers every passage. Text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.llm.attention import GatedAttention, Instances, fit_attention
from rigline.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_values,
)
from rigline.llm.columns import sanitize_text
from rigline.llm.passages import N_FEATURES, WORD_BUCKETS, extract_passage_features
from rigline.operators.keyed import first_per_key
from rigline.sources.scratch import scratch_scope, stage

# Cap the training sample because its ids are broadcast and sorted in a single task.
MAX_SAMPLE_DOCUMENTS = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the passage length used to train it."""

    network: GatedAttention
    passage_words: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    passage_words: int = 64,
    max_documents: int = 8_000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict the ``label`` column of ``labels`` (1 good, 0 bad) from text alone.

    Labelled documents are sampled in seeded hash order of their ids, up to ``max_documents``
    documents or ``max_passages`` passages. Null labels and ids are ignored. Ids are deduplicated
    and their labels averaged. With no labels, the model scores every document 0.5.
    """
    if not 0 < max_documents <= MAX_SAMPLE_DOCUMENTS:
        raise ValueError(f"max_documents must be from 1 to {MAX_SAMPLE_DOCUMENTS}.")
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    sampled_labels = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .filter("label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sort_keys)
        .limit(max_documents)
    )

    record_dtype = np.dtype(
        [("features", "<f2", (N_FEATURES,)), ("words", "<u2", (passage_words,))]
    )

    def featurize(texts: pa.Array) -> Columns:
        passages, offsets = extract_passage_features(texts, passage_words)
        records = np.rec.fromarrays(passages, record_dtype).tobytes()
        return [
            np.diff(offsets),
            to_binary_array(offsets * record_dtype.itemsize, records),
        ]

    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with scratch_scope():
        featurized = map_values(
            texts,
            sanitize_text(),
            featurize,
            "n INT, bag BINARY",
            sampled_labels.columns,
        )
        eligible = featurized.filter(F.col("n") <= max_passages)
        bags = stage(first_per_key(eligible, ["doc_id"], ["bag"]))
        running_totals = bags.select(
            "doc_id", F.sum("n").over(Window.orderBy(sort_keys)).alias("total")
        )
        within_budget = F.broadcast(
            running_totals.filter(F.col("total") <= max_passages)
        )
        sample = bags.join(within_budget, "doc_id").toArrow().sort_by("total")

    data, offsets = flatten_bytes(sample["bag"].combine_chunks())
    records, offsets = data.view(record_dtype), offsets // record_dtype.itemsize
    passages = Instances(records["features"].astype(np.float32), records["words"])
    network = fit_attention(
        passages, offsets, sample["label"].to_numpy(), WORD_BUCKETS, seed
    )
    return QualityModel(network, passage_words)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep`` columns, ``score`` (probability of label 1) and per-passage ``attention``.

    Null, empty and blank texts are treated as one empty passage and share the same score. Duplicate
    rows get equal scores. Texts are never truncated, and identical passages get equal attention.
    Other columns are ignored regardless of name, and empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> Columns:
        passages, offsets = extract_passage_features(texts, model.passage_words)
        output = model.network.forward(passages, offsets)
        return [
            output.scores,
            to_list_array(offsets, output.weights.astype(np.float32)),
        ]

    return map_values(
        docs, sanitize_text(), score_batch, "score DOUBLE, attention ARRAY<FLOAT>", keep
    )
