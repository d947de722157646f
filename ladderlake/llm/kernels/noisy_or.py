"""Sentence splitting, cue extraction, and a sentence-level noisy-OR model trained on document-level labels.

A cue is a lexical feature: a lowercased word terminated by `$`, or a prefix of that word. Probabilities are
represented as hazards, -log(1 - p), because the noisy-OR of probabilities corresponds to the sum of their hazards.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderlake.llm.kernels.ragged import (
    to_list_array,
    split_texts,
    flatten_bytes,
    parent_indices,
    to_struct_array,
    run_starts,
    rebatch_by_size,
    split_words,
)

Batches = Iterable[pa.RecordBatch]

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_PUNCTUATION = string.punctuation + "«»‘’‚“”„…–—¡¿"
# Intercept of a sentence's log-odds. It is negative so that weak cues contribute little.
_BIAS = -4.0


class Sentences(NamedTuple):
    """Sentences of a batch of texts as byte ranges, split at newlines and at spaces following `.`, `!` or `?`."""

    text: pa.Array
    document: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        data, lengths = flatten_bytes(texts)
        is_end = data == ord("\n")
        is_end[1:] |= (data[1:] == ord(" ")) & (
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )[:-1]
        return cls(*split_texts(data, lengths, np.flatnonzero(is_end) + 1))

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """For each cue type, yield every word's sentence and vocabulary index, and the cue of each vocabulary entry."""
        words, lengths = split_words(self.text)
        encoded = words.dictionary_encode()
        normalized = (
            pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
            .cast(pa.string())
            .dictionary_encode()
        )
        terminated = pc.binary_join_element_wise(normalized.dictionary, "$", "")
        sentence_idx = parent_indices(lengths)
        word_idx = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
        yield sentence_idx, word_idx, terminated
        for length in STEM_LENGTHS:
            is_longer = pc.greater(pc.utf8_length(terminated), length)
            yield sentence_idx, word_idx, pc.if_else(
                is_longer, pc.utf8_slice_codeunits(terminated, 0, length), None
            )

    def matches(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs for occurrences of the cues in `vocabulary`."""
        pairs, base = [], len(vocabulary) + 1
        for sentence_idx, word_idx, cues in self.cues():
            cue_idx = (
                pc.index_in(cues, value_set=vocabulary)
                .fill_null(-1)
                .to_numpy()[word_idx]
            )
            pairs.append(sentence_idx[cue_idx >= 0] * base + cue_idx[cue_idx >= 0])
        pairs = np.sort(np.concatenate(pairs))
        return np.divmod(pairs[run_starts(pairs)], base)


def cue_counts(batches: Batches) -> Batches:
    """Yield each cue's document frequency per batch, both overall and among documents with `label` 1."""
    for batch in rebatch_by_size(batches):
        sentences = Sentences.of(batch["text"])
        labels = batch["label"].to_numpy()
        for sentence_idx, word_idx, cues in sentences.cues():
            encoded = cues.dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy()[word_idx].astype(np.int64)
            pairs = np.sort(
                (codes * len(batch) + sentences.document[sentence_idx])[codes >= 0]
            )
            cue_idx, doc_idx = np.divmod(pairs[run_starts(pairs)], len(batch))
            counts = {
                "n_all": np.bincount(cue_idx),
                "n_toxic": np.bincount(cue_idx, labels[doc_idx]).astype(np.int64),
            }
            yield pa.record_batch({"cue": encoded.dictionary} | counts)


def bags(batches: Batches, cues: list[str]) -> Batches:
    """Yield each document's `label` and its (sentence, cue) matches as the parallel lists `sentences` and `cues`."""
    for batch in rebatch_by_size(batches):
        sentences = Sentences.of(batch["text"])
        sentence_idx, cue_idx = sentences.matches(pa.array(cues, pa.string()))
        counts = np.bincount(sentences.document[sentence_idx], minlength=len(batch))
        columns = {"sentences": sentences.start[sentence_idx], "cues": cue_idx}
        columns = {
            name: to_list_array(values.astype(np.int32), counts)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"ticket": batch["ticket"], "label": batch["label"]} | columns
        )


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the hazard of a logistic sentence score.

    The hazard is shifted to be 0 without evidence, so document length alone does not raise the score.
    """
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with positive cue `weights` and a `leak` term, the hazard of a document with no cues."""

    weights: dict[str, float]
    leak: float

    def score(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's `score` and its `offending` sentences, those that score at least `threshold`."""
        sentences = Sentences.of(texts)
        sentence_idx, cue_idx = sentences.matches(
            pa.array(list(self.weights), pa.string())
        )
        weights = np.fromiter(self.weights.values(), float)
        hazards = _hazard(
            np.bincount(sentence_idx, weights[cue_idx], len(sentences.start))
        )
        probs = -np.expm1(-hazards)
        flagged = np.flatnonzero(probs >= threshold)
        excerpts = sentences.text.take(flagged).cast(texts.type)
        offending = to_struct_array(
            start=sentences.start[flagged].astype(np.int32),
            score=probs[flagged],
            sentence=excerpts,
        )
        return to_struct_array(
            score=-np.expm1(
                -self.leak - np.bincount(sentences.document, hazards, len(texts))
            ),
            offending=to_list_array(
                offending,
                np.bincount(sentences.document[flagged], minlength=len(texts)),
            ),
        )


def fit(
    labels: np.ndarray,
    doc_idx: np.ndarray,
    offsets: np.ndarray,
    cue_idx: np.ndarray,
    l2_penalty: float,
    n_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the cue weights and leak term to `labels` by maximum likelihood with L2 regularization.

    `doc_idx`, `offsets` and `cue_idx` are ordered parallel arrays giving each match's document, sentence offset and
    cue. Weights are optimized with Adam (Kingma and Ba, 2015) and clipped to be non-negative.
    """
    is_sentence_start = run_starts(doc_idx) | run_starts(offsets)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    sentence_to_doc = doc_idx[is_sentence_start]
    weights = np.ones(cue_idx.max(initial=-1) + 1)
    momentum = 0.0
    second_moment = 0.0
    leak = (labels.sum() + 0.5) / (len(labels) + 10)
    for step in range(1, n_steps + 1):
        evidence = np.bincount(sentence_idx, weights[cue_idx], len(sentence_to_doc))
        hazards = leak + np.bincount(sentence_to_doc, _hazard(evidence), len(labels))
        probs = -np.expm1(-hazards)
        evidence_gradient = (1 - labels / probs)[sentence_to_doc] / (
            1 + np.exp(-_BIAS - evidence)
        )
        gradient = (
            np.bincount(cue_idx, evidence_gradient[sentence_idx], len(weights))
            + l2_penalty * weights
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(weights - 0.3 * (1 - step / (n_steps + 1)) * direction, 0)
        # Re-estimate the leak from the share of toxic documents it explains, as in expectation maximization.
        leak = (np.sum(labels * leak / probs) + 0.5) / (len(labels) + 10)
    return weights, float(leak)
