"""Finding license notices in documents, with DataFrame functions only.

A set-similarity join between blocks of text and templates of notices. Words are ordered by
how often they occur in the whole corpus, rarest first. To hold enough of a template, a block
must have one of the template's first few words in this order (its prefix), must have enough
words, and must have enough of them left after the first one they share. Blocks that pass
these filters are compared with the template's whole set of words.

Short names of licenses are templates too. They must be held whole, and an exact check then
finds the places where their words stand one after another.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from dockflow.llm.stages import kept

#: Names of licenses, and the label each one gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings of common notices, and the label each one gives.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}
#: Share of a template's words that a block must hold.
CONTAINMENT = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Letters, digits and everything beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def find_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``,
    ``labels`` and ``score`` of every document.

    ``n_base`` counts the places where a phrase stands, ``first_word`` and ``last_word`` are
    the smallest and largest word at which one starts (from 0; NULL if there is none), and
    ``base_labels`` names them. ``labels`` adds the templates of which some block holds the
    share ``containment`` of the words; ``score`` is the largest share held by a
    match, 0 without one. Labels are sorted and joined by commas.

    A block is twice as long as the longest template and overlaps the next one by half, so a
    notice lies whole in one of them. NULL and empty texts have no words and no labels.
    Repeated rows are scanned each; an empty table gives no rows."""
    notices = [(t, label, 1.0) for t, label in phrases.items()] + [(t, label, containment) for t, label in templates.items()]
    split = [[w for w in re.split(BETWEEN_WORDS, text.lower()) if w] for text, _, _ in notices]
    half = max(map(len, split))

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    known = sorted({w for text in split for w in text})
    often = dict(words.select(F.explode("words").alias("word")).where(F.col("word").isin(known)).groupBy("word").count().collect())
    order = sorted(known, key=lambda w: (often.get(w, 0), w))

    # One row for each word of a template's prefix, with the word's place in the template.
    index = []
    for k, ((_, label, share), text) in enumerate(zip(notices, split)):
        own = sorted(set(text), key=order.index)
        need = max(1, ceil(share * len(own) - 1e-9))
        index += [(word, k, label, k < len(phrases), at, need, own, text) for at, word in enumerate(own[: len(own) - need + 1])]
    names = ["word", "notice", "label", "base", "place", "need", "own", "text"]
    rows = [F.struct(*((_strings(v) if isinstance(v, list) else F.lit(v)).alias(n) for n, v in zip(names, row))) for row in index]
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))

    block = lambda k: F.struct((k * half).alias("at"), F.slice("words", k * half + 1, F.lit(2 * half)).alias("words"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size("words") - 1, F.lit(0)) / half).cast("int")), block)
    rare = _strings(sorted({row[0] for row in index}))
    found = kept(words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], rare)).alias("blocks")), "license_blocks")

    # ``held`` are the words of a block that any template has, in the order of all words.
    held = found.select("row", F.inline("blocks")).withColumn("held", F.array_intersect(_strings(order), F.col("words")))
    met = held.select("row", "at", "words", "held", F.posexplode("held").alias("nth", "word")).join(F.broadcast(prefixes), "word")
    left = F.least(F.size("own") - F.col("place"), F.size("held") - F.col("nth"))
    shared = F.size(F.array_intersect("held", "own"))
    near = met.where((F.size("held") >= F.col("need")) & (left >= F.col("need"))).withColumn("shared", shared).where("shared >= need")
    near = near.dropDuplicates(["row", "at", "notice"])

    # A phrase counts in the block in whose first half it starts.
    starts = F.filter(F.sequence(F.lit(0), F.lit(half - 1)), lambda k: F.slice("words", k + 1, F.size("text")) == F.col("text"))
    placed = near.withColumn("starts", F.when(F.col("base"), F.transform(starts, lambda k: F.col("at") + k))).where("not base or size(starts) > 0")
    matches = placed.groupBy("row").agg(
        F.sum(F.when(F.col("base"), F.size("starts"))).alias("n_base"),
        F.min(F.array_min("starts")).alias("first_word"),
        F.max(F.array_max("starts")).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max(F.col("shared") / F.size("own")).alias("score"),
    )
    return found.drop("blocks").join(matches, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        *(F.concat_ws(",", F.sort_array(c)).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
