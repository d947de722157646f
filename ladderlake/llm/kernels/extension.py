"""Seed-and-extend detection of repeated word sequences.

An occurrence is a seed plus its surrounding words, `text`, of which `lead` precede the anchor. It covers the windows
that start at word offsets `first` to `last` relative to the anchor; both are at most 0. `positions` lists the anchor's
positions in the document, with several entries if the passage repeats within the document.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderlake.llm.kernels import spans
from ladderlake.llm.kernels.hashing import combine, ngram_hashes, winnow, word_hashes
from ladderlake.llm.kernels.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    run_starts,
    rebatch_by_size,
    split_words,
    text_slices,
    rebatch_by_group,
)

Batches = Iterable[pa.RecordBatch]


def document_seeds(batches: Batches, window: int, gram: int) -> Batches:
    """Yield the distinct seeds (anchor hashes) of each document."""
    for batch in rebatch_by_size(batches):
        words, lengths = split_words(batch["text"])
        runs = winnow(word_hashes(words), lengths, window, gram)
        pairs = pa.table({"row": runs.text, "seed": runs.anchor_hash}).group_by(
            ["row", "seed"], use_threads=False
        )
        for seed_batch in pairs.aggregate([]).to_batches():
            yield batch.select(["id", "digest"]).take(seed_batch["row"]).append_column(
                "seed", seed_batch["seed"]
            )


def occurrences(batches: Batches, window: int, gram: int) -> Batches:
    """Yield the occurrences of the anchors listed in the `seeds` column."""
    for batch in rebatch_by_size(batches):
        words, lengths = split_words(batch["text"])
        tokens = word_hashes(words)
        runs = winnow(tokens, lengths, window, gram)
        matching_runs = np.flatnonzero(
            np.isin(runs.anchor_hash, batch["seeds"].flatten().to_numpy())
        )
        row, start, stop, anchor, seed = (values[matching_runs] for values in runs)
        base, window_hashes = lengths_to_offsets(lengths)[row], ngram_hashes(
            tokens, window
        )
        context = combine(
            combine(window_hashes[base + start], window_hashes[base + stop - 1]),
            base.astype(np.uint64),
        )
        order = np.argsort(context, kind="stable")
        group_starts = np.flatnonzero(run_starts(context[order]))
        positions = to_list_array(
            anchor[order].astype(np.int32), np.diff(group_starts, append=len(order))
        )
        row, start, stop, anchor, seed, base = (
            v[order[group_starts]] for v in (row, start, stop, anchor, seed, base)
        )
        n_words = stop - start + window - 1
        context_words = to_list_array(
            words.take(concat_ranges(base + start, n_words)), n_words
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(row),
                "digest": batch["digest"].take(row),
                "positions": positions,
                "text": pc.binary_join(context_words, pa.scalar(" ", words.type)),
                "lead": (anchor - start).astype(np.int32),
                "seed": seed,
                "first": (start - anchor).astype(np.int32),
                "last": (stop - 1 - anchor).astype(np.int32),
                "is_repeat": np.zeros(len(row), bool),
            }
        )


class _Windows(NamedTuple):
    """Window ranges, each belonging to the occurrence at index `row` of a batch."""

    row: np.ndarray
    seed: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Windows":
        return cls(
            np.arange(len(batch)),
            *(batch[name].to_numpy() for name in ("seed", "first", "last"))
        )

    def take(self, selection: np.ndarray) -> "_Windows":
        return self._make(values[selection] for values in self)

    def as_rows(self, batch: pa.RecordBatch, is_repeat: bool) -> pa.RecordBatch:
        columns = {
            name: batch[name].take(self.row) for name in ("id", "digest", "positions")
        }
        text = (
            pa.nulls(len(self.row), batch["text"].type)
            if is_repeat
            else batch["text"].take(self.row)
        )
        columns |= {
            "text": text,
            "lead": batch["lead"].take(self.row),
            "seed": self.seed,
        }
        columns |= {
            "first": self.first.astype(np.int32),
            "last": self.last.astype(np.int32),
        }
        return pa.record_batch(
            columns | {"is_repeat": np.full(len(self.row), is_repeat)}
        )


def _align_on_anchors(
    texts: pa.Array, anchor_offsets: pa.Array, window: int, gram: int
) -> np.ndarray:
    """Return a zero-padded matrix of word hashes, with one row per occurrence and all anchors in the same column."""
    words, lengths = split_words(texts)
    aligned = np.zeros((len(texts), 2 * window - gram), np.uint64)
    starts = (
        np.arange(len(texts)) * aligned.shape[1]
        + window
        - gram
        - anchor_offsets.to_numpy()
    )
    aligned.ravel()[concat_ranges(starts, lengths)] = word_hashes(words)
    return aligned


def _extend_matches(
    windows: _Windows,
    hashes: np.ndarray,
    earliest_hashes: np.ndarray,
    is_later: np.ndarray,
    window: int,
) -> tuple[_Windows, _Windows]:
    """Extend each occurrence's match against the earliest occurrence. Return the repeated and unresolved windows.

    A window that extends past the match may still match one in a third document. Both then diverge from the earliest
    occurrence at the same position with the same word, so they are regrouped under a seed that includes that word.
    """
    row, seed, first, last = windows
    anchor = hashes.shape[1] - window
    is_mismatch = np.pad(
        hashes != earliest_hashes, ((0, 0), (1, 1)), constant_values=True
    )
    left = -is_mismatch[:, anchor::-1].argmax(axis=1)
    right = is_mismatch[:, anchor + 1 :].argmax(axis=1)
    matched = _Windows(
        row, seed, np.maximum(first, left), np.minimum(last, right - window)
    )

    def extend_seed(offset: np.ndarray) -> np.ndarray:
        column = np.clip(anchor + offset, 0, hashes.shape[1] - 1)
        seed_with_position = combine(seed.view(np.uint64), column.astype(np.uint64))
        return combine(seed_with_position, hashes[np.arange(len(hashes)), column]).view(
            np.int64
        )

    before = _Windows(row, extend_seed(left - 1), first, np.minimum(last, left - 1))
    after = _Windows(
        row, extend_seed(right), np.maximum(matched.first, right - window + 1), last
    )
    pending = _Windows(*map(np.concatenate, zip(before, after)))
    return matched.take(is_later & (matched.first <= matched.last)), pending.take(
        pending.first <= pending.last
    )


def extend_once(batches: Batches, window: int, gram: int) -> Batches:
    """Run one extension step against the `earliest` column, yielding repeats and occurrences with extended seeds."""
    for batch in rebatch_by_size(batches):
        earliest = batch["earliest"]
        hashes = _align_on_anchors(batch["text"], batch["lead"], window, gram)
        earliest_hashes = _align_on_anchors(
            earliest.field("text"), earliest.field("lead"), window, gram
        )
        is_later = batch["id"].to_numpy() > earliest.field("id").to_numpy()
        repeats, pending = _extend_matches(
            _Windows.of(batch), hashes, earliest_hashes, is_later, window
        )
        yield repeats.as_rows(batch, is_repeat=True)
        yield pending.as_rows(batch, is_repeat=False)


def extend_fully(batches: Batches, window: int, gram: int) -> Batches:
    """Extend matches until every window is resolved and yield the repeats. Input must be grouped by seed."""
    for batch in rebatch_by_group(batches, "seed"):
        ids = batch["id"].to_numpy()
        hashes = _align_on_anchors(batch["text"], batch["lead"], window, gram)
        pending, repeat_batches = _Windows.of(batch), []
        while len(pending.row):
            pending = pending.take(np.lexsort((ids[pending.row], pending.seed)))
            row = pending.row
            is_first = run_starts(pending.seed)
            earliest = row[is_first][np.cumsum(is_first) - 1]
            repeats, pending = _extend_matches(
                pending, hashes[row], hashes[earliest], ids[row] > ids[earliest], window
            )
            repeat_batches.append(repeats.as_rows(batch, is_repeat=True))
        yield pa.concat_batches(repeat_batches)


def _word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    return np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))


def cut_repeats(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge each text's repeated word spans and remove them along with their trailing whitespace."""
    for texts, repeats in batches:
        for rows in text_slices(texts):
            data = texts[rows].cast(pa.large_binary()).to_pylist()
            merged_spans, word_offsets = [
                spans.merge_spans(*row) for row in spans.from_arrow(repeats[rows])
            ], map(_word_starts, data)
            n_words, deduplicated_texts = [], []
            for text, (starts, stops), offsets in zip(data, merged_spans, word_offsets):
                n_words.append(len(offsets) - 1)
                deduplicated_texts.append(
                    spans.remove_spans(text, offsets[starts], offsets[stops])
                )
            yield to_struct_array(
                kept_text=pa.array(deduplicated_texts, texts.type),
                repeats=spans.to_arrow(merged_spans),
                n_words=np.array(n_words, np.int64),
                n_removed=np.array(
                    [(stops - starts).sum() for starts, stops in merged_spans], np.int64
                ),
            )
