"""Vectorized byte-pair encoding (BPE) token counting over many pre-tokens, stored as one ragged array of symbols."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ladderlake.llm.kernels.characters import normalize_and_lowercase, pretokenize
from ladderlake.llm.kernels.ragged import (
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    slice_by_weight,
    split_words,
    sums,
)

_NO_MERGE = np.iinfo(np.int32).max
# Number of symbols merged per batch, sized to keep each step in the CPU cache.
_BATCH_SYMBOLS = 2**17


class Merges:
    """Ranked BPE merge rules. Each merge must rank after the merges that produce its two inputs."""

    def __init__(
        self, lefts: Sequence[int], rights: Sequence[int], results: Sequence[int]
    ) -> None:
        rank_by_result = {result: rank for rank, result in enumerate(results)}
        if any(
            rank_by_result.get(part, -1) >= rank
            for rank, pair in enumerate(zip(lefts, rights))
            for part in pair
        ):
            raise ValueError("A merge ranks before one that makes a part of it")
        self._pairs = pd.Index(self._keys(np.array(lefts), np.array(rights)))
        self._results = np.array(results, np.int32)

    @staticmethod
    def _keys(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return (lefts.astype(np.int64) << 32) | rights.astype(np.int64)

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._keys(lefts, rights))
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after all merges. Sequences must be non-empty.

        In each step, every sequence merges all occurrences of its lowest-ranked pair from left to right. Only pairs
        adjacent to a merge are looked up again, and finished sequences are dropped from the arrays.
        """
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), np.int32(_NO_MERGE))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            counts[active] = lengths
            keep_mask = np.repeat(can_merge, lengths)
            pos = np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            pos = pos[
                (
                    pos
                    - np.maximum.accumulate(pos * run_starts(pos - np.arange(len(pos))))
                )
                % 2
                == 0
            ]
            symbols[pos] = self._results[ranks[pos]]
            keep_mask[pos + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pos] = True
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[
                can_merge
            ]
            active = active[can_merge]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_merged = is_merged[keep_idx]
            stale = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
        return counts


class TokenCounter:
    """A BPE token counter that NFC-normalizes and lowercases text, drops whitespace, and marks pre-token ends.

    `inner` and `final` map each byte to its symbol inside and at the end of a pre-token, respectively.
    """

    def __init__(
        self,
        merges: Merges,
        inner: Sequence[int],
        final: Sequence[int],
        pattern: str,
        specials: Sequence[str],
    ) -> None:
        self._merges = merges
        self._specials = sorted(specials, key=len, reverse=True)
        self._inner = np.array(inner, np.int32)
        self._final = np.array(final, np.int32)
        self._pieces_and_breaks = regex.compile(f"{pattern}|\n")

    def _piece_counts(self, pretokens: pa.Array) -> np.ndarray:
        data, lengths = flatten_bytes(pretokens)
        symbols = self._inner[data]
        offsets = lengths_to_offsets(lengths)
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        counts = [
            self._merges.surviving(
                symbols[offsets[chunk.start] : offsets[chunk.stop]], lengths[chunk]
            )
            for chunk in slice_by_weight(lengths, _BATCH_SYMBOLS)
        ]
        return np.concatenate(counts)

    def _word_counts(self, words: Sequence[str]) -> np.ndarray:
        """Count the tokens in each word.

        Normalization and pre-tokenization never cross whitespace, so all words are processed as a single string.
        """
        [pretokens] = pretokenize(
            [normalize_and_lowercase("\n".join(["", *words, ""]))],
            self._pieces_and_breaks,
        )
        encoded = pa.array(pretokens, pa.large_string()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        word_boundaries = np.flatnonzero(codes == codes[0])
        return (
            np.diff(
                lengths_to_offsets(self._piece_counts(encoded.dictionary)[codes])[
                    word_boundaries
                ]
            )
            - 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one token and acts as a separator."""
        n_special = np.zeros(len(texts), np.int64)
        for special_token in self._specials:
            if (n_matches := pc.count_substring(texts, special_token).to_numpy()).any():
                n_special = n_special + n_matches
                texts = pc.replace_substring(texts, special_token, " ")
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        tokens_per_word = self._word_counts(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return n_special + sums(tokens_per_word[encoded.indices.to_numpy()], lengths)
