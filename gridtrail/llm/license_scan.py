"""Find licence statements in whole texts with DataFrame functions alone.

Two ways work together.  Set phrases are found wherever their words stand
consecutively.  Longer statements are found by an exact set-similarity join of
text blocks (sentences, even over wrapped lines) with templates: a block matches
if it holds at least the threshold share of a template's distinct words.  Template words
are ordered from rare to frequent in the corpus; a match must hold one of the
template's first few, so only blocks with such a rare word are looked at
(prefix filter), then blocks with too few words or with too little left to
share are dropped (length and positional filters), and the rest is verified.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases and the label each one gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence statements as their publishers word them, with the label each one gives.
TEMPLATES = [
    ("apache", "Licensed under the Apache License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("reserved", "All rights reserved"),
]

#: ASCII characters that separate words; all others belong to words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WITHIN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: str) -> list[str]:
    return re.findall(f"{WITHIN}+", text.lower())


def _any_of(phrases: list[str]) -> str:
    """A pattern of phrases as whole words, without regard to ASCII case."""
    each = "|".join(f"{BETWEEN}+".join(_words(p)) for p in sorted(phrases, key=len, reverse=True))
    return f"(?<!{WITHIN})(?i:{each})(?!{WITHIN})"


def block_end(templates: list[tuple[str, str]]) -> str:
    """A pattern of the places where text blocks end.

    These are sentence marks, lines without words, and line breaks after the
    last or before the first word of a template.  Any other line break may wrap
    a statement, and so may one between words that follow each other in a template.
    """
    each = [_words(text) for _, text in templates]
    pairs = sorted({pair for words in each for pair in zip(words, words[1:])})
    ends = [r"(?<=[.!?;])[ \t\r\n]+", rf"\n{BETWEEN}*\n"]
    for last in sorted({words[-1] for words in each}):
        following = "|".join(b for a, b in pairs if a == last)
        ends.append(rf"(?<=(?<!{WITHIN}){last}){BETWEEN}*\n" + (rf"(?!{BETWEEN}*(?:{following})(?!{WITHIN}))" if following else ""))
    for first in sorted({words[0] for words in each}):
        before = "|".join(a for a, b in pairs if b == first)
        ends.append(rf"\n(?={BETWEEN}*{first}(?!{WITHIN}))" + (rf"(?<!(?<!{WITHIN})(?:{before}){BETWEEN}{{1,80}})" if before else ""))
    return f"(?i:{'|'.join(ends)})"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WITHIN}+")).cast("long")


def rarest_first(docs: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts that hold them, fewest first."""
    held = F.array_intersect(F.array(*map(F.lit, words)), F.split(F.lower("text"), f"{BETWEEN}+"))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def postings(order: list[str], templates: list[tuple[str, str]], threshold: float) -> list[tuple[str, int, int, str, list[str]]]:
    """Each template's first words in ``order``: (word, its position, words needed, label, all words)."""
    out = []
    for label, text in templates:
        words = sorted(set(_words(text)), key=order.index)
        needed = math.ceil(threshold * len(words) - 1e-9)
        out += [(w, i, needed, label, words) for i, w in enumerate(words[: len(words) - needed + 1])]
    return out


def _table(spark: SparkSession, rows: list[tuple[str, int, int, str, list[str]]]) -> DataFrame:
    row = lambda w, i, needed, label, words: F.struct(
        F.lit(w).alias("word"), F.lit(i).alias("at"), F.lit(needed).alias("needed"), F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("template")
    )
    return spark.range(1).select(F.inline(F.array(*(row(*r) for r in rows))))


def license_labels(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence labels of every whole text, with the places of the set phrases.

    One row per input row; a null or empty text has no words and no labels.
    ``first_word`` and ``last_word`` are the smallest and largest word position
    at which a phrase starts.  ``score`` is the largest share of a template
    that a block holds, or 1 where a phrase stands.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = rarest_first(rows, sorted({w for _, t in templates for w in _words(t)}))
    wanted = postings(order, templates, threshold)
    rare = _any_of(sorted({p[0] for p in wanted}))

    # A space in front keeps the part before the first place, even where a text starts with a phrase.
    parts = F.split(F.concat(F.lit(" "), F.col("text")), f"(?={_any_of(list(phrases))})")
    labels = [F.when(F.col("text").rlike(_any_of([p for p in phrases if phrases[p] == label])), F.lit(label)) for label in sorted(set(phrases.values()))]
    # Of each block with a rare template word, the template words it holds, rare ones first.
    blocks = F.transform(
        F.filter(F.split("text", block_end(templates)), lambda b: b.rlike(rare)),
        lambda b: F.array_intersect(F.array(*map(F.lit, order)), F.split(F.lower(b), f"{BETWEEN}+")),
    )
    found = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        _count_words(F.col("text")).alias("n_words"),
        parts.alias("parts"),
        F.when(F.size(parts) > 1, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")).alias("base"),
        F.when(F.col("text").rlike(rare), blocks).alias("blocks"),
    )
    found = found.select(
        "row",
        "doc_id",
        "n_words",
        (F.size("parts") - 1).cast("long").alias("n_base"),
        F.when(F.size("parts") > 1, _count_words(F.col("parts")[0])).alias("first_word"),
        F.when(F.size("parts") > 1, F.col("n_words") - _count_words(F.element_at("parts", -1))).alias("last_word"),
        "base",
        F.explode_outer("blocks").alias("block"),
    )
    held = found.select("*", F.posexplode_outer("block").alias("position", "word"))
    left = F.least(F.size("template") - F.col("at"), F.size("block") - F.col("position"))
    near = (F.size("block") >= F.col("needed")) & (left >= F.col("needed") - F.least(F.col("at"), F.col("position")))
    joined = held.join(_table(docs.sparkSession, wanted), "word", "left").withColumn(
        "shared", F.when(near, F.size(F.array_intersect("template", "block")) / F.size("template"))
    )
    same = [F.first(c).alias(c) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base")]
    hit = F.when(F.col("shared") >= threshold - 1e-9, F.col("label"))
    one = joined.groupBy("row").agg(*same, F.collect_set(hit).alias("more"), F.max("shared").alias("shared"))
    return one.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "more")), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("shared", F.lit(0.0))).alias("score"),
    )
