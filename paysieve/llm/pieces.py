"""SentencePiece encoding, using a streaming Viterbi search, and decoding.

The search makes one pass over the text and tracks the best path of pieces ending at each character
boundary. Only boundaries within the maximum piece length of the current position can be extended.
Once their paths all trace back to a common boundary, the ids before it are final and are emitted.

Unigram models weight each piece by its log-probability. BPE scores are merge ranks, so maximizing
their sum would not give the ids a downstream model was trained on. The BPE encoding is instead the
unique path on which every pair of adjacent pieces is reproduced when BPE is applied to that pair
alone. Those transitions get weight zero and all others -inf, so the same search finds that path.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysieve.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_results,
    sizes_to_offsets,
    slice_by_bytes,
)
from paysieve.llm.frames import ship_library

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and how far below the lowest piece it scores an unknown character.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_CHARACTER_BITS = 21
_PAIR_BITS = 20
_CHUNK_LENGTH = 256


@dataclass(frozen=True)
class Tokenizer:
    """Column functions that encode and decode text with a broadcast SentencePiece model.

    Token ids match the SentencePiece library's, without BOS and EOS; special token names in the
    input are treated as plain text. A model without byte fallback emits one unknown id per unknown
    character. Nulls are preserved, and an empty string has no ids. Each row is processed whole and
    independently, so duplicate rows, other columns and empty tables need no special handling.
    """

    model: Broadcast[bytes]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load the local model file at `path`, or the default model in `$TOKENIZER_DIR`."""
        ship_library(spark)
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(spark.sparkContext.broadcast(file.read()))

    def encode(self, text: str | Column) -> Column:
        """Encode `text` as an array of integer token ids."""
        model = self.model

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            codec = _get_codec(model.value)
            return concat_results(
                codec.encode(texts[chunk]) for chunk in slice_by_bytes(texts, 2**21)
            )

        return encode_pieces(text)

    def decode(self, ids: str | Column) -> Column:
        """Decode an array of token `ids` to text.

        For a model with byte fallback and no normalization, this is the exact inverse of `encode`,
        except that a literal U+2581 in the input decodes to a space. Control ids, null ids and ids
        outside the vocabulary are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        model = self.model

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            codec = _get_codec(model.value)
            starts = range(0, len(id_lists), 256)
            return concat_results(
                codec.decode(id_lists.slice(start, 256)) for start in starts
            )

        return decode_pieces(ids)


class Viterbi:
    """Streaming Viterbi search over `pieces`, a mapping from each non-special piece to its score.

    Pieces are stored in a trie, and `texts` holds the prefix for each node. Node 0 is the root, and
    represents an unknown character in the output.
    """

    def __init__(self, pieces: dict[str, float], by_merges: bool):
        self.pieces, self.by_merges = pieces, by_merges
        self.longest = max(map(len, pieces))
        self.unknown_score = (
            0.0 if by_merges else min(pieces.values()) - _UNKNOWN_PENALTY
        )
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        self.texts = sorted(prefixes, key=lambda text: (len(text), text))
        self.nodes = {text: node for node, text in enumerate(self.texts)}
        self.is_piece = np.array([text in pieces for text in self.texts])
        self.lengths = np.array([len(text) or 1 for text in self.texts])
        self.children, self.weights = _MemoizedFunction(
            self._child, np.int64
        ), _MemoizedFunction(self._weight, np.float64)

    def _child(self, key: int) -> int:
        node, code_point = divmod(key, 2**_CHARACTER_BITS)
        return self.nodes.get(self.texts[node] + chr(code_point), 0)

    def _weight(self, key: int) -> float:
        prev_piece, piece = (self.texts[node] for node in divmod(key, len(self.texts)))
        if not self.by_merges:
            return self.pieces[piece]
        expected_split = [prev_piece, piece] if prev_piece else [piece]
        return 0.0 if self._merged(prev_piece + piece) == expected_split else -math.inf

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short string, highest score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self.pieces.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def split(
        self, characters: np.ndarray, offsets: np.ndarray, goes_on: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segment the streams `characters[offsets[i]:offsets[i + 1]]` in one vectorized pass.

        Yields pieces as they are finalized: the index of each one's last character, and its node.
        Set `goes_on` if the input is a prefix of a single longer stream, in which case the trailing
        pieces are not finalized.
        """
        length_order = np.argsort(-np.diff(offsets))
        starts = offsets[:-1][length_order]
        ends = offsets[1:][length_order]
        active_counts = len(starts) - np.cumsum(np.bincount(ends - starts))[:-1]
        committed = starts.copy()
        next_check = self.longest
        # Each entry is the last piece of the best path up to and including that character.
        backpointers = np.zeros(len(characters), np.int32)
        best_score = np.zeros(len(starts))
        best_piece = np.zeros(len(starts), np.int64)
        # For each partial match: its stream, trie node, preceding path score and preceding piece.
        window = [best_piece[:0], best_piece[:0], best_score[:0], best_piece[:0]]
        for step, count in enumerate(active_counts.tolist()):
            pos = starts[:count] + step
            new_matches = (
                np.arange(count),
                np.zeros_like(pos),
                best_score[:count],
                best_piece[:count],
            )
            stream, node, score, prev_piece = map(
                np.concatenate, zip(window, new_matches)
            )
            node = self.children(node << _CHARACTER_BITS | characters[pos][stream])

            complete_idx = np.flatnonzero(self.is_piece[node])
            path_score = score[complete_idx] + self.weights(
                prev_piece[complete_idx] * len(self.texts) + node[complete_idx]
            )
            is_known = self.is_piece[node[-count:]]
            best_score = np.where(
                is_known, -np.inf, best_score[:count] + self.unknown_score
            )
            np.maximum.at(best_score, stream[complete_idx], path_score)
            best_idx = complete_idx[path_score == best_score[stream[complete_idx]]]
            best_piece = np.zeros_like(pos)
            np.maximum.at(best_piece, stream[best_idx], node[best_idx])
            backpointers[pos] = best_piece

            active_idx = np.flatnonzero(
                (node > 0) & (pos + 1 < ends[:count] + goes_on)[stream]
            )
            window = [
                stream[active_idx],
                node[active_idx],
                score[active_idx],
                prev_piece[active_idx],
            ]
            if step >= next_check:
                common_boundary = self._meeting_points(
                    backpointers, pos + 1, *window[:2]
                )
                yield from self._path(backpointers, committed[:count], common_boundary)
                committed[:count] = common_boundary
                next_check = step + max(self.longest, (pos - common_boundary).max())
        if not goes_on:
            yield from self._path(backpointers, committed, ends)

    def _meeting_points(
        self,
        backpointers: np.ndarray,
        current: np.ndarray,
        stream: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        """Return the last boundary shared by all surviving paths of each stream."""
        boundary = np.concatenate([current, current[stream] - self.lengths[node]])
        stream = np.concatenate([np.arange(len(current)), stream])
        common_boundary = current.copy()
        while True:
            np.minimum.at(common_boundary, stream, boundary)
            is_ahead = boundary > common_boundary[stream]
            if not is_ahead.any():
                return common_boundary
            boundary[is_ahead] -= self.lengths[backpointers[boundary[is_ahead] - 1]]

    def _path(
        self, backpointers: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while (has_remaining := ends > starts).any():
            starts = starts[has_remaining]
            ends = ends[has_remaining]
            yield ends - 1, backpointers[ends - 1]
            ends = ends - self.lengths[backpointers[ends - 1]]


class _MemoizedFunction:
    """Maps a function over arrays of non-negative integers, using a fixed-size result cache."""

    def __init__(self, function: Callable[[int], float], dtype: type, bits: int = 20):
        self.function = lru_cache(2**17)(function)
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(2**bits, -1)
        self.values = np.zeros(2**bits, dtype)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self.shift).view(np.int64)
        values = self.values[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self.function(key) for key in new_keys.tolist()]
            )[inverse]
            self.keys[slots[misses]] = keys[misses]
            inserted = misses[self.keys[slots[misses]] == keys[misses]]
            self.values[slots[inserted]] = values[inserted]
        return values


class _Codec:
    """Executor-side codec. The SentencePiece library only parses the model and normalizes text."""

    def __init__(self, model_file: bytes):
        model = self.model = SentencePieceProcessor(model_proto=model_file)
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        surfaces = [b""] * model.vocab_size()
        for token_id in range(model.vocab_size()):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                surfaces[token_id] = bytes.fromhex(piece[3:5])
                self.byte_ids[surfaces[token_id][0]] = token_id
            elif model.is_unknown(token_id):
                surfaces[token_id] = model.decode([token_id]).encode()
            elif not model.is_control(token_id) and not model.is_unused(token_id):
                surfaces[token_id] = piece.replace(SPACE, " ").encode()
                self.ids[piece] = token_id
        self.surfaces = pa.array([*surfaces, b""], pa.binary())
        self.added_prefix = " " if model.normalize("a").startswith(SPACE) else ""
        scores = {
            piece: model.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self.search = Viterbi(scores, by_merges=not _is_unigram(model))
        pairs = "".join(a + b for piece in self.ids for a, b in zip(piece, piece[1:]))
        self.within_pieces = np.zeros(2**_PAIR_BITS, bool)
        self.within_pieces[_pair_hashes(_code_points(pairs))[::2]] = True
        self.certain_length = lru_cache(1024)(self._certain_length)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize the texts into words and encode each distinct word once.

        Words are split between characters that are never adjacent within a piece, so every path
        has a boundary there.
        """
        normalized = [self.model.normalize(text or "") for text in texts.to_pylist()]
        characters = _code_points("".join(normalized))
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self.within_pieces[_pair_hashes(characters)]
        is_boundary[text_offsets] = True
        self._cut_long_words(characters, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(characters)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def _cut_long_words(self, characters: np.ndarray, is_boundary: np.ndarray) -> None:
        """Split long words at finalized boundaries. Long runs repeat, so most chunks are cached."""
        boundaries = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(boundaries) > 16 * _CHUNK_LENGTH):
            pos, length = boundaries[word_idx], 1
            while length and pos + _CHUNK_LENGTH < boundaries[word_idx + 1]:
                length = self.certain_length(
                    characters[pos : pos + _CHUNK_LENGTH].tobytes()
                )
                pos += length
                is_boundary[pos] = True

    def _certain_length(self, chunk: bytes) -> int:
        characters = np.frombuffer(chunk, np.uint32)
        finalized = self.search.split(
            characters, np.array([0, len(characters)]), goes_on=True
        )
        return max((int(last_pos[0]) + 1 for last_pos, _ in finalized), default=0)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() // 4)
        characters = np.frombuffer(words.buffers()[2], np.uint32, offsets[-1])
        # Store each piece's node at its last character, or ~code point (negative) if it is unknown.
        piece_codes = np.zeros(len(characters), np.int64)
        for last_pos, node in self.search.split(characters, offsets):
            piece_codes[last_pos] = np.where(
                node > 0, node, ~characters[last_pos].astype(np.int64)
            )
        last_positions = np.flatnonzero(piece_codes)
        pieces = pa.array(piece_codes[last_positions]).dictionary_encode()
        ids = pa.array(
            map(self._piece_ids, pieces.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        ids = ids.take(pieces.indices)
        word_offsets = ids.offsets.take(np.searchsorted(last_positions, offsets))
        return pa.ListArray.from_arrays(word_offsets, ids.values)

    def _piece_ids(self, piece_code: int) -> list[int]:
        if piece_code > 0:
            return [self.ids[self.search.texts[piece_code]]]
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in chr(~piece_code).encode()]
        return [self.model.unk_id()]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self.surfaces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self.added_prefix)
            for text in joined
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_hashes(characters: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only leaves a word unsplit."""
    return (characters[:-1] * np.uint32(1021) + characters[1:]) & np.uint32(
        2**_PAIR_BITS - 1
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support; the library does not expose the model type."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


@lru_cache(maxsize=2)
def _get_codec(model_file: bytes) -> _Codec:
    """Return a codec cached per worker process, so that its caches are reused across tasks."""
    return _Codec(model_file)
