"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    GOLDEN_RATIO_64,
    run_starts,
    slice_by_bytes,
    count_distinct_values,
)
from paysieve.llm.frames import ship_library, with_struct_fields

UNDETERMINED = "und"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to `longest` into `2 ** bits` buckets."""

    longest: int = 3
    bits: int = 17

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO count matrix as (text index, bucket, count) arrays, sorted by row.

        Texts are padded with a space on either side, so each has at least one entry.
        """
        padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        cell_dtype = np.min_scalar_type(len(padded) << self.bits)
        rows = np.repeat(
            np.arange(len(padded), dtype=cell_dtype) << self.bits, [*map(len, padded)]
        )
        hashes = np.ones(len(code_points) + 1, np.uint64)
        cells = []
        for offset in range(self.longest):
            hashes = (hashes[:-1] + code_points[offset:]) * GOLDEN_RATIO_64
            cell = (hashes >> np.uint64(64 - self.bits)).astype(cell_dtype) | rows[
                offset:
            ]
            cells.append(cell[rows[offset:] == rows[: len(cell)]])
        cell, count = count_distinct_values(np.concatenate(cells))
        return cell >> self.bits, cell & (2**self.bits - 1), count


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model with a log prior and n-gram bucket log-likelihoods for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    hasher: NgramHasher

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per language to `path`, which must not already exist."""
        columns = {
            "language": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_likelihoods": pa.array(
                list(self.log_likelihoods), pa.list_(pa.float32())
            ),
            "longest": np.full(len(self.languages), self.hasher.longest),
            "bits": np.full(len(self.languages), self.hasher.bits),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageClassifier:
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("language")
        hasher_params = table.select(["longest", "bits"]).to_pylist()
        hasher = NgramHasher(**hasher_params[0]) if hasher_params else NgramHasher()
        matrix = (
            pc.list_flatten(table["log_likelihoods"])
            .to_numpy()
            .reshape(-1, 2**hasher.bits)
        )
        return cls(
            table["language"].to_pylist(), table["log_prior"].to_numpy(), matrix, hasher
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the predicted language of the full `text`, and its probability `score`.

        Texts that are null or contain no letters get `und` and 0, as do all texts if the model is
        empty. Ties are broken by language name. All rows and all other columns are preserved.
        Does not shuffle.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = slice_by_bytes(texts, 2**18)
            return pa.concat_arrays(
                [broadcast_model.value.predict(texts[chunk]) for chunk in chunks]
            )

        return with_struct_fields(docs, predict_language("text"))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Multiply the sparse n-gram counts by the log-likelihoods and take each text's argmax."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            text_idx, bucket, count = self.hasher.counts(texts)
            offsets = run_starts(text_idx)
            sums = [
                np.add.reduceat(row[bucket] * count, offsets)
                for row in self.log_likelihoods
            ]
            log_joint = np.stack(sums, axis=1) + self.log_priors
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            mask = has_letter.to_numpy(zero_copy_only=False)
            best_idx[mask] = log_joint.argmax(1)[mask]
            score[mask] = (
                1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)[mask]
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(score)], ["lang_pred", "score"]
        )


def fit_language_classifier(
    docs: DataFrame,
    label_col: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.05,
    max_languages: int = 200,
) -> LanguageClassifier:
    """Fit a classifier on full-text n-gram counts per label, skipping null texts and labels.

    Tasks pre-aggregate their counts before the shuffle, so a dominant language causes no skew. The
    model holds one value per language and bucket. More than `max_languages` labels raises an error,
    which bounds the data collected and broadcast.
    """
    ship_library(docs.sparkSession)
    examples = docs.select(
        F.col(label_col).cast("string").alias("language"), "text"
    ).dropna()
    doc_counts = dict(
        examples.groupBy("language").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"column {label_col} has more than {max_languages} languages")
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**hasher.bits, np.int64))
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in slice_by_bytes(texts, 2**18):
                    _, bucket, count = hasher.counts(texts[chunk])
                    np.add.at(totals[languages.index(language.as_py())], bucket, count)
        for lang_idx, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": lang_idx << hasher.bits | nonzero, "count": total[nonzero]}
            )

    partial_counts = examples.mapInArrow(count_ngrams, "cell long, count long")
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), 2**hasher.bits), smoothing)
    counts.flat[cells["cell"].to_numpy()] += cells["count"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    priors = np.array([doc_counts[language] for language in languages]) / sum(
        doc_counts.values()
    )
    return LanguageClassifier(languages, np.log(priors), log_likelihoods, hasher)
