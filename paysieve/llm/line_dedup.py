"""Boilerplate removal: drop lines that occur on many distinct sites.

Raw line frequency is a poor signal, since a single site may repeat its own content many times. A
line that appears on many sites, such as a cookie notice, is not specific to any of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.frames import stored_steps

# An estimate within this many standard errors of the threshold is replaced by an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from the `text` column.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs
    and carriage returns. With `keep_first`, each boilerplate line is retained in the document with
    the smallest `doc_id`, so that a widely syndicated article is not dropped from the corpus.

    All rows and columns are preserved, and `lines_removed` is added or overwritten. Blank lines are
    never removed, null text stays null, and text with every line removed becomes an empty string.
    Null sites do not count toward `min_sites`, but their documents are still cleaned, as are
    duplicate rows and rows with null ids.
    """
    with stored_steps(docs.sparkSession) as materialize:
        lines = written(_hash_lines(docs, site))
        matches = lines.join(
            written(_find_frequent_lines(lines, min_sites, sketch_bits)), "line_hash"
        )
        if keep_first:
            matches = matches.filter("NOT doc_id <=> first_doc_id")
        positions = F.collect_set("place").alias("at")
        removals = materialize(matches.groupBy("doc_id", "text_hash").agg(positions))

    join_condition = docs["doc_id"].eqNullSafe(removals["doc_id"])
    join_condition &= F.xxhash64(docs["text"]) == removals["text_hash"]
    # `removals` grows with the corpus, so never broadcast it. A hash join avoids sorting the text.
    joined = docs.join(removals.hint("shuffle_hash"), join_condition, "left")
    rows = joined.select(F.struct(docs["*"]).alias("row"), removals["at"])
    rows = rows.withColumn(
        "lines", F.when(F.col("at").isNotNull(), F.split("row.text", "\n"))
    )
    clean_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), at), i -> lines[i])"
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.array_join(clean_lines, "\n"), "row.text")
    )
    row = row.withField("lines_removed", F.coalesce(F.array_size("at"), F.lit(0)))
    # The generator blocks pushdown of later filters, which would re-split the text for every line.
    return rows.select(F.inline(F.array(row)))


def find_boilerplate_lines(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return the lines that `remove_boilerplate` would remove, for review.

    The columns are `line_hash`, `first_doc_id` (the smallest id containing the line), `sites` (the
    distinct site count) and `is_exact` (false if that is an estimate well above the threshold).
    """
    with stored_steps(docs.sparkSession) as materialize:
        return materialize(
            _find_frequent_lines(
                written(_hash_lines(docs, site)), min_sites, sketch_bits
            )
        )


def _hash_lines(docs: DataFrame, site: str | Column) -> DataFrame:
    """Explode documents into one row per non-blank line, with hashes in place of the text."""
    site = F.col(site) if isinstance(site, str) else site
    site_hash = F.when(site.isNotNull(), F.xxhash64(site)).alias("site")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), site_hash, "text"
    )
    return (
        rows.select("*", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\r")))
        .filter("line <> ''")
        .select(
            "doc_id",
            "text_hash",
            "site",
            "place",
            F.xxhash64("line").alias("line_hash"),
        )
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find lines on at least `min_sites` sites by HyperLogLog, counting borderline cases exactly.

    Sketches are merged map-side, so even a very common line shuffles only one sketch per task. The
    exact distinct count runs only on lines whose estimate is close to `min_sites`.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.ceil(
        _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    site_counts = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("doc_id").alias("first_doc_id"),
    )
    estimates = written(site_counts.filter(F.col("sites") >= min_sites - margin))
    above_margin = F.col("sites") >= min_sites + margin
    exact_counts = (
        lines.join(estimates.filter(~above_margin), "line_hash")
        .groupBy("line_hash", "first_doc_id")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("is_exact"))
        .filter(F.col("sites") >= min_sites)
    )
    return exact_counts.unionByName(
        estimates.filter(above_margin).withColumn("is_exact", F.lit(False))
    )
