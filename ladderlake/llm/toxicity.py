"""Toxicity scoring with multiple-instance learning (Maron and Lozano-Pérez, 1998).

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores. Training uses only
document-level labels and selects a small set of predictive features (cues). Sentence scores then locate the toxic text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    log,
    octet_length,
    xxhash64,
    zeroifnull,
)

from ladderlake.llm.corpus import text_or_empty, with_struct_fields
from ladderlake.llm.kernels import noisy_or
from ladderlake.llm.kernels.noisy_or import ToxicityModel
from ladderlake.llm.kernels.ragged import list_lengths, parent_indices, text_slices
from ladderlake.llm.steps import Store, workspace

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: int, score: double, sentence: string>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """The model is fitted on a sample of at most `max_documents` labelled ids and `max_bytes` of their text.

    Spark selects the `max_cues` features most associated with toxic documents, requiring a log-likelihood ratio of at
    least `min_surprise`. Only their occurrences in the sample are collected to the driver. `penalty` is the L2
    regularization strength, which spreads weight across a document's features instead of concentrating it on one that
    may be spurious.
    """

    max_documents: int = 20_000
    max_bytes: int = 128 * 1024**2
    max_cues: int = 2000
    min_surprise: float = 6.0
    penalty: float = 0.05
    n_steps: int = 300


def _sample(
    store: Store, docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample the labelled texts with the smallest id hashes (`ticket`), up to the document and byte limits."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    sampled_labels = (
        doc_labels.withColumn("ticket", xxhash64("doc_id"))
        .orderBy("ticket")
        .limit(config.max_documents)
    )
    texts = store(
        docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
    )
    sizes = texts.groupBy("ticket").agg(F.sum(octet_length("text")).alias("n_bytes"))
    cumulative_sizes = sizes.withColumn(
        "n_bytes", F.sum("n_bytes").over(Window.orderBy("ticket"))
    )
    return texts.join(
        broadcast(store(cumulative_sizes.filter(col("n_bytes") <= config.max_bytes))),
        "ticket",
        "left_semi",
    )


def _select_features(sample: DataFrame, config: TrainingConfig) -> list[str]:
    """Select the top features by log-likelihood ratio among those whose toxicity rate exceeds the base rate."""
    base_rate = sample.agg(avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    counts = sample.mapInArrow(
        noisy_or.cue_counts, "cue string, n_all long, n_toxic long"
    ).groupBy("cue")
    counts = counts.agg(
        F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic")
    )
    n_all, n_toxic = col("n_all"), col("n_toxic")
    outcomes = [(n_toxic, base_rate), (n_all - n_toxic, 1 - base_rate)]
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / (n_all * prior)))
        for observed, prior in outcomes
    )
    candidates = counts.filter(
        (log_likelihood_ratio >= config.min_surprise) & (n_toxic > n_all * base_rate)
    )
    top_features = (
        candidates.orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(config.max_cues)
        .collect()
    )
    # Drop stems that only occur with a longer feature, as they would spread its weight to unseen words.
    redundant_stems = {
        (feature[:length], *observed)
        for feature, *observed in top_features
        for length in noisy_or.STEM_LENGTHS
        if length < len(feature)
    }
    return [row.cue for row in top_features if tuple(row) not in redundant_stems]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the texts in `docs` whose `doc_id` has a `toxic` label in `labels`.

    Null ids and null labels are ignored. An id with multiple labels is toxic if any is positive, and duplicate
    documents count once per occurrence. Unless both classes are present, the model has no features and gives every
    text the same score. The result is independent of row order.
    """
    with workspace(docs.sparkSession) as store:
        sample = _sample(store, docs, labels, config)
        features = _select_features(sample, config)
        schema = "ticket long, label int, sentences array<int>, cues array<int>"
        bags = (
            sample.mapInArrow(partial(noisy_or.bags, cues=features), schema)
            .toArrow()
            .sort_by("ticket")
        )
    sentence_ids, feature_ids = (
        bags[name].combine_chunks() for name in ("sentences", "cues")
    )
    occurrences = (
        parent_indices(list_lengths(feature_ids)),
        sentence_ids.flatten().to_numpy(),
        feature_ids.flatten().to_numpy(),
    )
    weights, leak = noisy_or.fit(
        bags["label"].to_numpy(), *occurrences, config.penalty, config.n_steps
    )
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight > 0
        },
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a document-level `score` from 0 to 1, and the `offending` sentences that score at least `threshold`.

    Each sentence includes its `start` offset in UTF-8 bytes. Rows are scored independently on their text with no
    shuffle, so ids may be null or duplicated. A null or empty text gets the minimum score, set by the model's leak term.
    """

    @arrow_udf(_SCORE_SCHEMA)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield model.score(texts[row_slice], threshold)

    return with_struct_fields(docs, score_udf(text_or_empty()))
