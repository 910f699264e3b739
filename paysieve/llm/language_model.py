"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. A unigram
has probability (c + 1) / (N + V + 1), where c is its count, N is the number of training tokens and
V is the vocabulary size. Higher-order n-grams are interpolated with the next lower order:

    P(w | h) = (c(h w) + a(h) P(w | h without its first token)) / (c(h) + a(h))

The prior weight a(h) = smoothing * sqrt(c(h)) models how the number of distinct continuations of a
context grows with its count. Each distribution sums to one.

The full automaton grows with the corpus, so it is never held on one machine. Each block of texts
receives the corpus counts of its own n-grams and builds only the states and arcs it can reach.
N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    GOLDEN_RATIO_64,
    NON_SPACE,
    TokenizedWords,
    expand_group_indices,
    window_hashes,
)
from paysieve.llm.counting import BLOCK_BYTES, CorpusBlocks, corpus_totals
from paysieve.llm.frames import stored_steps

ROOT = 0
_LANE_TOKENS = 32


def score_texts(
    docs: DataFrame,
    learn_from: Column | bool = True,
    order: int = 3,
    smoothing: float = 30.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where `learn_from` is true, and score every row's full `text`.

    Returns one row per row of `docs`, with only these columns:

    - `doc_id`, and `learned_from`, which is false where `learn_from` is null;
    - `n_tokens` and `n_known`: the total and in-vocabulary token counts;
    - `train_tokens`: the number of training tokens, the same in all rows;
    - `base_score` and `score`: the log10 probability under the unigram model and the full model.

    A null text is treated as empty and has only the end token. Duplicate rows each count towards
    training, and `doc_id` may be null. Without training rows, all scores are 0.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order must be at least 1 and smoothing positive")
    is_training = F.coalesce(F.lit(learn_from), F.lit(False)).alias("learned_from")
    rows = docs.select(F.col("doc_id").cast("long"), "text", is_training)
    with stored_steps(docs.sparkSession) as persist_result:
        blocks = CorpusBlocks.of(rows, block_bytes)
        counts = [
            blocks.count(partial(_training_counts, length=n + 1)) for n in range(order)
        ]
        vocab_size, train_tokens = corpus_totals(counts[0])
        scores = blocks.map(
            partial(
                _score_block,
                outcomes=train_tokens + vocab_size + 1,
                smoothing=smoothing,
            ),
            counts,
            "doc_id long, learned_from boolean, n_tokens long, n_known long,"
            " base_score double, score double",
        )
        return persist_result(scores).withColumn(
            "train_tokens", F.lit(train_tokens).cast("long")
        )


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of several texts, with each token's text index and position in that text.

    Each text is padded with the end token on both sides. The one at position 0 only provides
    context and is not counted.
    """

    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Tokens:
        words = TokenizedWords.of(texts, NON_SPACE)
        text_idx, position = expand_group_indices(words.counts + 2)
        hashes = np.full(len(text_idx), GOLDEN_RATIO_64)
        hashes[(position > 0) & (position <= words.counts[text_idx])] = words.hashes()
        return cls(hashes, text_idx, position)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys, and each occurrence's last-token index and key index."""
        end_idx = np.flatnonzero(self.place >= length - 1)
        hashes = window_hashes(self.hashes, end_idx - length + 1, length)
        keys, ngram_idx = np.unique(hashes, return_inverse=True)
        return keys, end_idx, ngram_idx


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with contexts as states, observed n-grams as arcs and log10 probability weights.

    A state's failure arc backs off to its context without the first token. `ROOT` is the empty
    context and has an arc for every label. `arcs` holds `state * labels + label`, sorted ascending.
    """

    order: int
    labels: int
    arcs: np.ndarray
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    @classmethod
    def build(
        cls, tokens: Tokens, counts: list[np.ndarray], outcomes: int, smoothing: float
    ) -> tuple[BackoffAutomaton, np.ndarray, np.ndarray]:
        """Return the automaton reachable from `tokens`, and each token's label and corpus count.

        `counts[n - 1]` holds the corpus count of each key of `tokens.ngrams(n)`.
        """
        order, n_labels = len(counts), len(counts[0])
        arcs, failure_arcs = [], [([ROOT], [0.0])]
        # Values carried over from the previous n-gram order, initialized for the empty context.
        ngram_ending_at = np.zeros(len(tokens.hashes), np.int64)
        states = np.array([ROOT])
        probability = np.ones(1)
        prior = np.ones(1)
        normalizer = np.array([float(outcomes)])
        for length, count in enumerate(counts, 1):
            _, end_idx, ngram_idx = tokens.ngrams(length)
            occurrence_end, count, ngram_idx = _renumber_in_text_order(
                end_idx, count, ngram_idx
            )
            if length == 1:
                token_labels = ngram_idx
                token_counts = count[ngram_idx]
            context = ngram_ending_at[occurrence_end - 1]
            suffix = ngram_ending_at[occurrence_end]
            probability = (count + prior[context] * probability[suffix]) / normalizer[
                context
            ]
            new_states = states[-1] + 1 + np.arange(len(count))
            backoff_states = states[0] + suffix
            target = np.where(
                (count > 0) & (length < order), new_states, backoff_states
            )
            arc_keys = (states[0] + context) * n_labels + token_labels[occurrence_end]
            seen = np.flatnonzero((count > 0) | (length == 1))
            seen = seen[np.argsort(arc_keys[seen])]
            arcs.append((arc_keys[seen], target[seen], np.log10(probability[seen])))
            if length < order:
                prior = smoothing * np.sqrt(np.maximum(count, 1))
                normalizer = count + prior
                failure_arcs.append((backoff_states, np.log10(prior / normalizer)))
                ngram_ending_at[end_idx], states = ngram_idx, new_states
        tables = map(np.concatenate, [*zip(*arcs), *zip(*failure_arcs)])
        return cls(order, n_labels, *tables), token_labels, token_counts

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, backing off as needed. Return the new states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.argsort(states)
        while len(pending):
            source = states[pending]
            arc_keys = source * self.labels + labels[pending]
            arc = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
            found = self.arcs[arc] == arc_keys
            matched = pending[found]
            arc = arc[found]
            pending = pending[~found]
            source = source[~found]
            states[matched], states[pending] = (
                self.arc_target[arc],
                self.failure_target[source],
            )
            weights[matched] += self.arc_weight[arc]
            weights[pending] += self.failure_weight[source]
        return states, weights

    def traverse(self, labels: np.ndarray, reset_mask: np.ndarray) -> np.ndarray:
        """Return each label's weight in a left-to-right pass, resetting to `ROOT` at `reset_mask`.

        A state depends only on the last `order - 1` labels, so the sequence can be split into
        vectorized lanes, each warmed up on that many preceding labels.
        """
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = np.empty((_LANE_TOKENS, len(lane_starts)))
        for offset in range(1 - self.order, _LANE_TOKENS):
            idx = np.clip(lane_starts + offset, 0, len(labels) - 1)
            states, weight = self.step(
                np.where(reset_mask[idx], ROOT, states), labels[idx]
            )
            if offset >= 0:
                weights[offset] = weight
        return weights.T.ravel()[: len(labels)]


def _renumber_in_text_order(
    end_idx: np.ndarray, count: np.ndarray, ngram_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Renumber n-grams by the position of one occurrence of each, to improve memory locality.

    Returns those occurrences' last-token indices, and `count` and `ngram_idx` in the new numbering.
    """
    selected = np.empty(len(count), np.int32)
    is_selected = np.zeros(len(ngram_idx), bool)
    selected[ngram_idx] = np.arange(len(ngram_idx), dtype=np.int32)
    is_selected[selected] = True
    new_idx = np.cumsum(is_selected, dtype=np.int32) - 1
    return (
        end_idx[is_selected],
        count[ngram_idx[is_selected]],
        new_idx[selected[ngram_idx]],
    )


def _training_counts(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram keys in a block, with their counts in the block's training texts."""
    tokens = Tokens.of(rows["text"])
    keys, end_idx, ngram_idx = tokens.ngrams(length)
    train_mask = rows["learned_from"].to_numpy()[tokens.text] & (tokens.place > 0)
    return keys, np.bincount(ngram_idx[train_mask[end_idx]], minlength=len(keys))


def _score_block(
    rows: pa.Table, counts: list[np.ndarray], outcomes: int, smoothing: float
) -> pa.Table:
    tokens = Tokens.of(rows["text"])
    automaton, labels, token_counts = BackoffAutomaton.build(
        tokens, counts, outcomes, smoothing
    )
    is_scored = tokens.place > 0
    text_idx = tokens.text[is_scored]
    count = token_counts[is_scored]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "learned_from": rows["learned_from"],
            "n_tokens": np.bincount(text_idx),
            "n_known": np.bincount(text_idx[count > 0], minlength=len(rows)),
            "base_score": np.bincount(text_idx, np.log10((count + 1) / outcomes)),
            "score": np.bincount(
                text_idx, automaton.traverse(labels, ~is_scored)[is_scored]
            ),
        }
    )
