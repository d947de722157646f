"""Byte-pair encoding as a finite-state transducer (Berglund, Martens and van der Merwe, 2024), and streaming decoding."""

from array import array
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ladderlake.llm.kernels.characters import pretokenize
from ladderlake.llm.kernels.ragged import (
    to_list_array,
    split_texts,
    flatten_bytes,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    sums,
)

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END, _N_SYMBOLS = 256, 257
# Below this many pieces, a scalar loop is faster than the vectorized one.
_MIN_VECTORIZED_BATCH = 64
_CHUNK_TOKENS = 4096


class Transducer:
    """BPE transducer that reads a piece byte by byte and emits each token once no further input can change it.

    A state is the pending bytes: those read but not yet emitted. For any continuation, the token covering the last
    pending byte starts at a suffix that is a prefix of some token, and the bytes before it are encoded independently.
    An arc evaluates all these candidates at once and emits their common token prefix. This subset construction is
    lazy: arcs are built on first use, and the cache is reset once it holds more than `most_arcs`.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = 600_000) -> None:
        self._ranks, self._most_arcs = ranks, most_arcs
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {
            token[:stop] for token in ranks for stop in range(1, len(token) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        self._pending: list[bytes] = [b""]
        self._states: dict[bytes, int] = {b"": 0}
        self._encodings: dict[bytes, tuple[int, ...]] = {b"": ()}
        self._arcs: dict[int, int] = {}
        self._targets, self._outputs, self._output_offsets = (
            array("i"),
            array("i"),
            array("i", [0]),
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._pending))

    def _merged(self, data: bytes) -> tuple[int, ...]:
        """Encode a short byte string in isolation by applying BPE merges in rank order."""
        if (cached := self._encodings.get(data)) is not None:
            return cached
        ranks = self._ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        no_merge = float("inf")
        pair_ranks = [
            ranks.get(left + right, no_merge) for left, right in pairwise(parts)
        ]
        while (min_rank := min(pair_ranks, default=no_merge)) != no_merge:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            for j in range(max(i - 1, 0), min(i + 1, len(pair_ranks))):
                pair_ranks[j] = ranks.get(parts[j] + parts[j + 1], no_merge)
        return self._encodings.setdefault(data, tuple([ranks[part] for part in parts]))

    def _arc(self, key: int) -> int:
        """Return the arc id for the (state, symbol) pair packed in `key`, building the arc on a cache miss."""
        if (cached := self._arcs.get(key)) is not None:
            return cached
        state, symbol = divmod(key, _N_SYMBOLS)
        buffer = self._pending[state]
        n_emitted = len(buffer)
        if symbol != _END:
            buffer += bytes([symbol])
            candidates = [
                self._merged(buffer[:i])
                for i in range(len(buffer))
                if buffer[i:] in self._beginnings
            ]
            n_emitted = sum(self._lengths[rank] for rank in commonprefix(candidates))
        if (pending := buffer[n_emitted:]) not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        self._targets.append(self._states[pending])
        self._outputs.extend(self._merged(buffer[:n_emitted]))
        self._output_offsets.append(len(self._outputs))
        return self._arcs.setdefault(key, len(self._arcs))

    def _walk(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the arc id for each symbol. Steps are vectorized across pieces until only a few long ones remain."""
        offsets = lengths_to_offsets(lengths)
        path = np.empty(len(symbols), np.int32)
        cursors = offsets[:-1]
        stops = offsets[1:]
        states = np.zeros(len(lengths), np.int64)
        while len(cursors) >= _MIN_VECTORIZED_BATCH:
            keys = pa.array(states * _N_SYMBOLS + symbols[cursors]).dictionary_encode()
            distinct_arcs = np.fromiter(
                map(self._arc, keys.dictionary.to_numpy().tolist()), np.int32
            )
            path[cursors] = arcs = distinct_arcs[keys.indices.to_numpy()]
            has_next = cursors + 1 < stops
            cursors = cursors[has_next] + 1
            stops = stops[has_next]
            states = np.frombuffer(self._targets, np.int32)[arcs[has_next]].astype(
                np.int64
            )
        for start, stop, state in zip(
            cursors.tolist(), stops.tolist(), states.tolist()
        ):
            for i, symbol in enumerate(symbols[start:stop].tolist(), start):
                path[i] = arc = self._arc(state * _N_SYMBOLS + symbol)
                state = self._targets[arc]
        return path

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece to token ids by concatenating the outputs of the arcs on its path."""
        if len(self._arcs) > self._most_arcs:
            self._forget()
        data, lengths = flatten_bytes(pieces)
        path = self._walk(
            np.insert(data.astype(np.int16), np.cumsum(lengths), _END), lengths + 1
        )
        offsets = np.array(self._output_offsets)
        counts = offsets[path + 1] - offsets[path]
        return to_list_array(
            np.array(self._outputs)[concat_ranges(offsets[path], counts)],
            sums(counts, lengths + 1),
        )


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete character until its remaining bytes arrive.

    The state is the number of continuation bytes still expected. Malformed bytes decode to U+FFFD regardless of chunk
    boundaries.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        data = self._held + chunk
        n_expected, char_start = 0, 0
        # Any non-continuation byte resets the state, so only the last three bytes can form an incomplete character.
        for i in range(max(len(data) - 3, 0), len(data)):
            if 0x80 <= data[i] < 0xC0:
                n_expected = max(n_expected - 1, 0)
            else:
                n_expected = (data[i] >= 0xC0) + (data[i] >= 0xE0) + (data[i] >= 0xF0)
                char_start = i
        n_complete = char_start if n_expected else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return to_list_array(lists.flatten(), sums(list_lengths(lists), group_sizes))


class Codec:
    """Byte-level BPE tokenizer defined by a ranked vocabulary and a pre-tokenization pattern.

    The pattern must end a piece wherever a space follows a visible character, as all common patterns do.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must have all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._transducer = Transducer(self._ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def __reduce__(self):
        return Codec, (self._ranks, self._pattern.pattern)

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. An exact vocabulary match maps to that token even if no merges would produce it."""
        encoded = pieces.dictionary_encode()
        exact_ids = pc.index_in(encoded.dictionary, value_set=self._tokens)
        n_pieces = len(encoded.dictionary)
        candidates = pa.concat_arrays(
            [
                self._transducer.encode(encoded.dictionary),
                to_list_array(exact_ids, np.ones(n_pieces, int)),
            ]
        )
        selected_idx = np.arange(n_pieces) + n_pieces * exact_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        return candidates.take(selected_idx[encoded.indices.to_numpy()])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Texts are split before spaces so that each distinct word is encoded once."""
        data, lengths = flatten_bytes(texts)
        # No two-byte character at or above U+00C0 is whitespace.
        is_visible = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
            (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        )
        words, text_idx, _ = split_texts(
            data, lengths, np.flatnonzero(is_visible & (data[2:] == 0x20)) + 2
        )
        encoded = words.dictionary_encode()
        pieces = pretokenize(
            encoded.dictionary.to_numpy(zero_copy_only=False), self._pattern
        )
        piece_ids = self._piece_ids(
            pa.array(list(chain.from_iterable(pieces)), pa.large_binary())
        )
        word_ids = _concat_lists(piece_ids, np.fromiter(map(len, pieces), np.int64))
        return _concat_lists(
            word_ids.take(encoded.indices), np.bincount(text_idx, minlength=len(texts))
        )

    def _spelled(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        return flatten_bytes(self._tokens.take(valid_ids).fill_null("�".encode()))

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each token id sequence to text, in chunks. Null or unknown ids decode to U+FFFD."""
        data, sizes = self._spelled(sequences.flatten())
        offsets = lengths_to_offsets(sizes)
        decoder = Utf8StreamDecoder()
        texts = []
        for start, stop in pairwise(
            lengths_to_offsets(list_lengths(sequences)).tolist()
        ):
            chunks = pairwise([*range(start, stop, _CHUNK_TOKENS), stop])
            texts.append(
                "".join(
                    [
                        *(
                            decoder.feed(data[offsets[i] : offsets[j]].tobytes())
                            for i, j in chunks
                        ),
                        decoder.close(),
                    ]
                )
            )
        return texts

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Yield the text completed by each token id, then flush any buffered bytes."""
        decoder = Utf8StreamDecoder()
        for token_id in ids:
            yield decoder.feed(
                self._spelled(pa.array([token_id], pa.int64()))[0].tobytes()
            )
        yield decoder.close()
