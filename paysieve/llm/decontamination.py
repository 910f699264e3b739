"""Detect and remove benchmark contamination in training texts.

The benchmark's word windows (n-grams) are hashed and broadcast. Every window of every training text
is looked up in that index, and each hash match is verified word by word, so the result is exact.
The corpus is not shuffled. Words are runs of ASCII letters, digits and non-ASCII characters, with
A-Z lowercased, so differences in ASCII punctuation and whitespace do not prevent a match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.arrays import (
    ALPHANUMERIC,
    TokenizedWords,
    expand_group_indices,
    slice_by_bytes,
    window_hashes,
)
from paysieve.llm.frames import ship_library, with_struct_fields

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 8 * 2**20

# A span is a zero-based, half-open range, given in both word and UTF-8 byte offsets.
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPAN_TYPE = pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS])
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_FINDINGS_DDL = (
    f"struct<n_words: long, spans: array<struct<{', '.join(f'{f}: int' for f in _SPAN_FIELDS)}>>,"
    " item_ids: array<string>>"
)

_SEPARATORS_AS_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)
_PREFILTER_SHIFT = np.uint64(64 - 22)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find where each `text` contains a window of an item in `benchmark_df` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    All rows and columns are preserved, and these columns are added or replaced:

    - `n_words` and `n_hit`: the total word count and the number of words in any matched window;
    - `spans`: the matched spans in order, as word and UTF-8 byte ranges;
    - `item_ids`: the distinct IDs of the matched items, sorted as strings.

    A null text has no words, in either input. A null item ID is reported as an empty string.
    Duplicate rows, duplicate items and empty inputs are supported. At most `max_index_bytes` of
    item text, or one oversized item, is indexed and broadcast at a time; a larger benchmark takes
    multiple passes.
    """
    findings_df = _compute_findings(
        docs_df, benchmark_df, window_words, max_index_bytes
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    row_struct = F.col("row").withField("n_hit", n_hit)
    for name in _FINDINGS_TYPE.names:
        row_struct = row_struct.withField(name, F.col(name))
    return findings_df.select(row_struct.alias("row")).select("row.*")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove the `documents` that `find_contamination` flags, or only their matched `spans`.

    The columns and all clean rows are unchanged. Spans are removed in a single pass: words that
    become adjacent as a result are not searched again.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    findings_df = _compute_findings(
        docs_df, benchmark_df, window_words, max_index_bytes
    )
    if remove == "documents":
        return findings_df.filter("size(spans) = 0").select("row.*")
    clean_segments = F.expr("""zip_with(
            array_prepend(spans.end_byte, 0), array_append(spans.first_byte, length(bytes)),
            (first, end) -> string(substring(bytes, first + 1, end - first)))""")
    clean_text = F.when(
        F.size("spans") > 0, F.array_join(clean_segments, "")
    ).otherwise(F.col("row.text"))
    findings_df = findings_df.withColumn("bytes", F.col("row.text").cast("binary"))
    return findings_df.select(
        F.inline(F.array(F.col("row").withField("text", clean_text)))
    )


def _compute_findings(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, max_index_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct, along with its `n_words`, `spans` and `item_ids`."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = docs_df.sparkSession
    ship_library(spark)

    def add_findings(df: DataFrame, index: Broadcast[WindowIndex]) -> DataFrame:
        return with_struct_fields(
            df, _search_index(index, F.col("row.text"), F.struct(*_FINDINGS_TYPE.names))
        )

    def broadcast_index(items: list[tuple[str, str]]) -> Broadcast[WindowIndex]:
        return spark.sparkContext.broadcast(WindowIndex.of(items, window_words))

    empty_findings = F.expr(
        f"CAST(struct(0, array(), array()) AS {_FINDINGS_DDL}) AS found"
    )
    findings_df = docs_df.select(F.struct("*").alias("row"), empty_findings).select(
        "row", "found.*"
    )
    chunks = _chunk_benchmark(benchmark_df, max_index_bytes)
    index = broadcast_index(next(chunks))
    for items in chunks:
        findings_df = written(add_findings(findings_df, index))
        index.destroy()
        index = broadcast_index(items)
    return add_findings(findings_df, index)


def _chunk_benchmark(
    benchmark_df: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield the benchmark items in size-bounded chunks. Always yields at least one chunk."""
    items_df = benchmark_df.filter("text IS NOT NULL").selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    )
    items_df = items_df.withColumn(
        "bytes", F.octet_length("text") + F.octet_length("item_id") + 1
    )
    total_bytes = items_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes > max_bytes:
        items_df = items_df.repartition(-(-total_bytes // max_bytes))
    chunk, chunk_bytes = [], 0
    for item in items_df.toLocalIterator():
        if chunk and chunk_bytes + item.bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item.item_id, item.text))
        chunk_bytes += item.bytes
    yield chunk


@dataclass(frozen=True)
class WindowIndex:
    """An index of benchmark windows, sorted by hash. `sieve` is a prefilter on hash prefixes."""

    item_ids: list[str]
    words: TokenizedWords
    widths: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    first_word: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str]], window_words: int) -> WindowIndex:
        words = TokenizedWords.of(
            pa.array([text for _, text in items], pa.string()), ALPHANUMERIC
        )
        item_idx, first_word, hashes = words.windows(window_words)
        order = np.argsort(hashes)
        prefilter = np.zeros(2 ** (64 - int(_PREFILTER_SHIFT)), bool)
        prefilter[hashes >> _PREFILTER_SHIFT] = True
        item_ids = [item_id for item_id, _ in items]
        widths = np.minimum(words.counts, window_words)
        return cls(
            item_ids,
            words,
            widths,
            hashes[order],
            item_idx[order],
            first_word[order],
            prefilter,
        )

    def hits(
        self, words: TokenizedWords
    ) -> Iterator[tuple[int, int, int, frozenset[str]]]:
        """Yield the text index, start word, end word and item IDs of each verified match."""

        @cache
        def find_matching_items(
            passage: tuple[bytes, ...], low: int, high: int
        ) -> frozenset[str]:
            return frozenset(
                self.item_ids[item_idx]
                for item_idx, start in zip(
                    self.item[low:high], self.first_word[low:high]
                )
                if _extract_passage(self.words, start, start + self.widths[item_idx])
                == passage
            )

        word_hashes = words.hashes()
        for width in np.unique(self.widths[self.widths > 0]).tolist():
            text_indices, positions = expand_group_indices(
                np.maximum(words.counts - width + 1, 0)
            )
            starts = words.offsets[text_indices] + positions
            hashes = window_hashes(word_hashes, starts, width)
            candidates = np.flatnonzero(
                self.sieve[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
            )
            lows = np.searchsorted(self.hashes, hashes[candidates], "left")
            highs = np.searchsorted(self.hashes, hashes[candidates], "right")
            matches = np.stack(
                [text_indices[candidates], starts[candidates], lows, highs], axis=1
            )[highs > lows]
            for text_idx, start, low, high in matches.tolist():
                if item_ids := find_matching_items(
                    _extract_passage(words, start, start + width), low, high
                ):
                    yield text_idx, start, start + width, item_ids


def _extract_passage(words: TokenizedWords, start: int, end: int) -> tuple[bytes, ...]:
    passage_bytes = words.data[words.starts[start] : words.ends[end - 1]]
    return tuple(passage_bytes.translate(_SEPARATORS_AS_SPACES).split())


def _search_index(
    index: Broadcast[WindowIndex], text: Column, prior_findings: Column
) -> Column:
    """Search `text` against `index` and merge the matches into `prior_findings`."""

    @F.arrow_udf(_FINDINGS_DDL)
    def find_benchmark_passages(texts: pa.Array, findings: pa.Array) -> pa.Array:
        results = [
            _merge_findings(findings[chunk], texts[chunk], index.value)
            for chunk in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(results)

    return find_benchmark_passages(text, prior_findings)


def _merge_findings(
    prior_findings: pa.StructArray, texts: pa.Array, index: WindowIndex
) -> pa.StructArray:
    words = TokenizedWords.of(texts, ALPHANUMERIC)
    spans = defaultdict(list)
    item_id_sets = defaultdict(set)
    for text_idx, start, end, item_ids in index.hits(words):
        word_base = words.offsets[text_idx]
        byte_base = words.text_starts[text_idx]
        spans[text_idx].append(
            (
                start - word_base,
                end - word_base,
                words.starts[start] - byte_base,
                words.ends[end - 1] - byte_base,
            )
        )
        item_id_sets[text_idx].add(item_ids)
    findings = prior_findings.to_pylist()
    for text_idx, (finding, n_words) in enumerate(zip(findings, words.counts.tolist())):
        finding["n_words"] = n_words
        if text_idx in spans:
            prior_spans = [tuple(span.values()) for span in finding["spans"]]
            merged_spans = _merged(prior_spans + spans[text_idx])
            finding["spans"] = [dict(zip(_SPAN_FIELDS, span)) for span in merged_spans]
            finding["item_ids"] = sorted(
                set(finding["item_ids"]).union(*item_id_sets[text_idx])
            )
    return pa.array(findings, _FINDINGS_TYPE)


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, int, int, int]] = []
    for start, end, start_byte, end_byte in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end, start_byte, prev_end_byte = merged.pop()
            end = max(end, prev_end)
            end_byte = max(end_byte, prev_end_byte)
        merged.append((start, end, start_byte, end_byte))
    return merged
