"""License notice detection using an exact set-similarity join of text blocks with templates.

A block matches a template if it contains a given fraction of the template's distinct words,
regardless of order or extra words. Words are sorted by ascending block frequency in the corpus.
Blocks and templates are joined on their prefix words, pruned by length and positional filters, and
verified. The filters produce no false negatives. Rows are processed with built-in functions only.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.execution import written
from paysieve.llm.frames import create_literal_table, stored_steps, with_struct_fields

# Exact phrases that unambiguously identify a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices of common licenses, mapped to their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "under the GNU General Public License, version 2": "gpl-2",
    "under the GNU General Public License, version 3": "gpl-3",
    "under the GNU Lesser General Public License, version 3": "lgpl-3",
    "under the GNU Affero General Public License, version 3": "agpl-3",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines or sentence-ending line breaks, so line-wrapped notices stay intact.
_BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licenses detected in `text` for each row of `docs`.

    - `matches`: each `block` (0-based) and `template` where the block contains at least
      `min_percent` of the template's words, with the `label` and that fraction as `containment`.
      A match is not `specific` if another match in the block covers a strict superset of its words,
      as CC BY-NC does for CC BY.
    - `places`: the starting `word` (0-based) and `label` of each occurrence of the `phrases`.
    - `labels`: the sorted, distinct labels from `places` and the specific matches.
    - `score`: 1 if a phrase is found, otherwise the highest containment, or 0 with no matches.

    A null text is treated as empty. Duplicate rows and null ids are preserved, and other columns
    are ignored. The size of the templates bounds the data collected and broadcast.
    """
    if not 0 < min_percent <= 100 or not all(map(_split_words, [*templates, *phrases])):
        raise ValueError(
            "min_percent must be from 1 to 100, and each template must have a word"
        )
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template)}
    )
    with stored_steps(docs.sparkSession) as persist_result:
        tokenized = written(_tokenize_documents(docs, vocabulary, phrases))
        blocks = tokenized.select("row", F.posexplode("blocks").alias("block", "words"))
        matches = _aggregate_matches(
            _containment_join(blocks, templates, vocabulary, min_percent)
        )
        joined = tokenized.drop("blocks").join(matches, "row", "left")
        specific_labels = "filter(matches, m -> m.specific).label"
        return persist_result(
            joined.withColumn("matches", F.coalesce("matches", F.array())).selectExpr(
                "doc_id",
                "n_words",
                "places",
                "matches",
                f"array_sort(array_union(places.label, {specific_labels})) AS labels",
                "if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
            )
        )


def _split_words(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATORS, text.translate(_LOWER_CASE)) if word]


def _tokenize_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize texts and locate phrases in a single pass.

    Blocks keep only template words, since no other words can match.
    """
    text = F.coalesce("text", F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    blocks = F.transform(
        F.split(lowercased, _BLOCK_END),
        lambda block: F.array_remove(F.split(block, _SEPARATORS), ""),
    )
    tokenized = with_struct_fields(
        docs.select("doc_id", "text"), F.struct(blocks.alias("blocks"))
    )
    tokenized = with_struct_fields(
        tokenized, F.struct(F.flatten("blocks").alias("words"))
    )
    empty_positions = F.array().cast("array<struct<word: long, label: string>>")
    positions = [
        _find_phrase_positions(_split_words(phrase), label)
        for phrase, label in phrases.items()
    ]
    template_words = F.transform(
        "blocks",
        lambda words: F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary))),
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_sort(F.concat(empty_positions, *positions)).alias("places"),
        template_words.alias("blocks"),
    )


def _find_phrase_positions(phrase: list[str], label: str) -> Column:
    """Find where `phrase` starts in the `words` array, scanning only texts with all its words."""

    def matches_at(start: Column) -> Column:
        return reduce(
            and_, [F.get("words", start + i) == word for i, word in enumerate(phrase)]
        )

    has_all_words = reduce(and_, [F.array_contains("words", word) for word in phrase])
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), matches_at)
    positions = F.transform(
        starts,
        lambda pos: F.struct(
            pos.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(has_all_words, positions).otherwise(F.array())


def _containment_join(
    blocks: DataFrame,
    templates: Mapping[str, str],
    vocabulary: list[str],
    min_percent: int,
) -> DataFrame:
    """Return each matching (block, template) pair once, with their `common` words."""
    words = blocks.select(F.explode("words").alias("word"))
    block_freq = dict(words.groupBy("word").count().collect())
    words_by_freq = sorted(vocabulary, key=lambda word: (block_freq.get(word, 0), word))
    postings = _build_template_postings(templates, words_by_freq, min_percent)
    min_overlap = min((posting["needed"] for posting in postings), default=1)
    inverted_index = create_literal_table(
        blocks.sparkSession,
        postings,
        "token: long, template: string, label: string, wanted: array<long>, needed: int",
    )

    word_order = F.lit(words_by_freq).cast("array<string>")
    tokens = F.sort_array(
        F.transform("words", lambda word: F.array_position(word_order, word))
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    probes = (
        blocks.filter(F.size("words") >= min_overlap)
        .select("row", "block", tokens.alias("tokens"))
        .select("*", F.posexplode(prefix).alias("position", "token"))
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    # The join emits a pair once per shared prefix word; keep only the first to deduplicate.
    return (
        probes.join(F.broadcast(inverted_index), "token")
        .filter(length_filter & positional_filter)
        .withColumn("common", F.array_intersect("tokens", "wanted"))
        .filter("size(common) >= needed AND token = array_min(common)")
        .selectExpr(
            "row",
            "block",
            "template",
            "label",
            "common",
            "size(common) / size(wanted) containment",
        )
    )


def _build_template_postings(
    templates: Mapping[str, str], words_by_freq: list[str], min_percent: int
) -> list[dict]:
    """Build one posting per word in each template's prefix.

    The prefix is the template's k + 1 rarest words, where k is how many words a match may omit.
    """
    word_ranks = {word: rank for rank, word in enumerate(words_by_freq, 1)}
    postings = []
    for template, label in templates.items():
        tokens = sorted({word_ranks[word] for word in _split_words(template)})
        min_overlap = -(-len(tokens) * min_percent // 100)
        fields = {
            "template": template,
            "label": label,
            "wanted": tokens,
            "needed": min_overlap,
        }
        postings += [
            {"token": token, **fields}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return postings


def _aggregate_matches(pairs: DataFrame) -> DataFrame:
    """Collect each row's `matches`, flagging as `specific` those not subsumed in their block."""
    by_block = pairs.groupBy("row", "block").agg(
        F.collect_list(F.struct("template", "label", "containment", "common")).alias(
            "found"
        )
    )
    is_subsumed = (
        "size(o.common) > size(m.common) AND size(array_except(m.common, o.common)) = 0"
    )
    flagged_matches = F.expr(f"""transform(found, m -> named_struct(
            'block', block, 'template', m.template, 'label', m.label, 'containment', m.containment,
            'specific', NOT exists(found, o -> {is_subsumed})))""")
    matches = F.array_sort(F.flatten(F.collect_list(flagged_matches)))
    return by_block.groupBy("row").agg(matches.alias("matches"))
