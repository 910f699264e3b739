"""Tests comparing streaming Viterbi search with brute force and the SentencePiece library."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from paysieve.llm.arrays import sizes_to_offsets
from paysieve.llm.pieces import DEFAULT_MODEL, SPACE, Tokenizer, Viterbi
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import sample_dir


def search(piece_scores: dict[str, float], texts: list[str]):
    code_points = np.array([ord(char) for char in "".join(texts)], np.uint32)
    viterbi = Viterbi(piece_scores, by_merges=False)
    for end_positions, nodes in viterbi.split(
        code_points, sizes_to_offsets([len(text) for text in texts])
    ):
        yield from zip(end_positions.tolist(), [viterbi.texts[node] for node in nodes])


def test_unigram_segmentation_has_optimal_score():
    rng = random.Random(1)
    multi_char_pieces = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)
    }
    piece_scores = {
        piece: -rng.uniform(1, 6) for piece in [*"abc", *sorted(multi_char_pieces)]
    }
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(200)]

    @cache
    def best_score(text: str) -> float:
        prefixes = [piece for piece in piece_scores if text.startswith(piece)]
        return max(
            (
                piece_scores[piece] + best_score(text[len(piece) :])
                for piece in prefixes
            ),
            default=0.0,
        )

    segmentation = [piece for _, piece in sorted(search(piece_scores, texts))]
    assert "".join(segmentation) == "".join(texts)
    assert sum(map(piece_scores.get, segmentation)) == pytest.approx(
        sum(map(best_score, texts))
    )


def test_emits_pieces_incrementally():
    first_position, _ = next(search({"a": -3, "b": -3, "ab": -1}, ["ab" * 500]))
    assert first_position < 10


def test_defers_output_until_survivor_paths_converge():
    # The optimal segmentation depends on the final character.
    piece_scores = {"a": -9, "b": -9, "c": -30, "ab": -1, "ba": -1, "bc": -1}
    assert [piece for _, piece in sorted(search(piece_scores, ["ab" * 40]))] == [
        "ab"
    ] * 40
    shifted = [piece for _, piece in sorted(search(piece_scores, ["ab" * 40 + "c?"]))]
    assert shifted == ["a", *["ba"] * 39, "bc", ""]


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(2)
    # Synthetic noise with long repeated runs, which produce tied merge scores.
    fragments = [*" \n\t\r=-*.0aeé梦😀\0", "th", "<s>", SPACE]
    runs = [fragment * length for fragment in fragments for length in (1, 1, 2, 7, 40)]
    noise = ["".join(rng.choices(runs, k=9)) for _ in range(300)]
    sample = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet"), "text"
    )
    texts = [*EDGE_CASE_TEXTS * 2, *noise, *sample[:50], generate_text(1, 300_000)]
    texts += [
        "x" * 1_000_001,
        " " * 99_999,
        "=-" * 50_000,
        generate_text(2, 2_000).replace(" ", ""),
    ]

    tokenizer = Tokenizer.load(spark)
    encoded = (
        documents(spark, texts).coalesce(2).withColumn("ids", tokenizer.encode("text"))
    )
    actual = (
        encoded.withColumn("back", tokenizer.decode("ids")).toArrow().sort_by("doc_id")
    )
    reference = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert actual["ids"].to_pylist() == [
        None if t is None else reference.encode(t) for t in texts
    ]
    assert actual["back"].to_pylist() == [
        text and text.replace(SPACE, " ") for text in texts
    ]


def test_decode_skips_control_null_and_out_of_range_ids(spark):
    # 1 and 2 are the BOS and EOS IDs, 264 is " a", and 198 is half of a two-byte character.
    ids = spark.sql("SELECT array(1, 264, NULL, -4, 99999, 264, 198, 2) AS ids")
    assert ids.select(Tokenizer.load(spark).decode("ids")).first()[0] == "a a�"
