"""Finding licence names and notices in texts by diagonal voting.

Every pair of neighbouring words in a document is joined, by hash, to the places
where known phrases and notices have that pair. The difference of the two places is
a diagonal: the place where the whole notice would begin. Each joined pair votes for
its diagonal; diagonals next to each other are merged, which bridges words put in or
left out. A phrase must have all its votes on one diagonal. A notice is verified: most
of its pairs must stand there in its order, each counted once, and among them all
that tell it from other licences' notices.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.quality import once
from telemetra.sources.files import table_path

#: Phrases that name a licence; each word must match.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wordings of common notices, with the label that each gives.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "licensed under CC BY-NC": "cc-by-nc",
    "licensed under CC BY-SA": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
    "All rights reserved": "all-rights-reserved",
}
#: Share of a notice's word pairs that must be found, and how far apart merged diagonals may lie.
NOTICE_SHARE, MERGED_WORDS = 0.8, 3

#: Word pairs that tell notices of similar wording apart; a notice that has one must be found with it.
TELLING = {"gnu general", "gnu lesser", "lesser general", "version 2", "2 0", "version 3", "mozilla public",
           "commons attribution", "by nc", "by sa"}
#: What a telling pair counts besides 1, and pairs of a template whose votes share a number.
TELLING_WEIGHT, MASK_PAIRS = 1 << 20, 62

#: The most pairs of a notice that stand in its order, telling ones before others: for each pair the best run that ends there.
IN_ORDER = """aggregate(
    array_sort(flatten(transform(_found, f -> transform(
        filter(sequence(0, 61), p -> (f.mask & shiftleft(1L, p)) != 0),
        p -> struct(f.diagonal + f.part * 62 + p as at, -(f.part * 62 + p) as back))))),
    transform(weights, w -> 0L),
    (best, m) -> transform(best, (b, i) -> if(i = -m.back,
        greatest(b, get(weights, i) + coalesce(array_max(slice(best, 1, i)), 0L)), b)),
    best -> array_max(best))""".replace("61", str(MASK_PAIRS - 1)).replace("62", str(MASK_PAIRS))

WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Hash and place of every word pair of the templates; a few hundred rows."""
    rows = []
    for texts, exact in ((phrases, True), (notices, False)):
        for text, label in texts.items():
            words = re.split(WORD_GAPS, text.lower())
            rows += [(f"{label}:{text}", label, exact, len(words) - 1, place, one, two)
                     for place, (one, two) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int, place int, "
                                        "one string, two string")
    return table.select(F.xxhash64("one", "two").alias("_pair"), "template", "label", "exact", "pairs", "place")


def template_weights(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """What each word pair of each notice counts."""
    rows = []
    for text, label in notices.items():
        words = re.split(WORD_GAPS, text.lower())
        rows.append((f"{label}:{text}", [1 + TELLING_WEIGHT * (f"{one} {two}" in TELLING) for one, two in zip(words, words[1:])]))
    return spark.createDataFrame(rows, "template string, weights array<long>")


def find_licenses(documents: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Each document's other columns with n_words and the licences found in its whole text.

    ``places`` lists the base phrases (label and first word, counted from 0), ``notices``
    the notices with the share of each that was found. Both are empty for a null or
    empty text. ASCII letters match in either case. Input columns of these three
    names are replaced.
    """
    notices = NOTICES if notices is None else notices
    templates = template_pairs(documents.sparkSession, PHRASES if phrases is None else phrases, notices)
    others = [c for c in documents.columns if c not in (text, "n_words", "places", "notices")]
    table = documents.select(F.struct(F.lit(0).alias("_"), *others).alias("_others"),
                             F.monotonically_increasing_id().alias("_row"),
                             F.lower(F.coalesce(F.col(text), F.lit(""))).alias("_text"))
    table = once(table, "_words", f"filter(split(_text, r'{WORD_GAPS}'), w -> w != '')").drop("_text")
    pairs = table.select("_others", "_row", F.size("_words").alias("n_words"), F.posexplode_outer(F.expr(
        "transform(slice(_words, 2, size(_words)), (w, i) -> xxhash64(get(_words, i), w))")).alias("_at", "_pair"))
    votes = (pairs.join(F.broadcast(templates), "_pair", "left")
             .groupBy("_row", "template", (F.col("_at") - F.col("place")).alias("diagonal"),
                      F.floor(F.col("place") / MASK_PAIRS).cast("int").alias("part"))
             .agg(F.first("_others").alias("_others"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                  F.first("exact").alias("exact"), F.first("pairs").alias("pairs"), F.expr(f"bit_or(shiftleft(1L, place % {MASK_PAIRS}))").alias("mask")))
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(MERGED_WORDS)
    merged = (votes.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("_group", F.sum("_apart").over(along))
              .groupBy("_row", "template", "_group")
              .agg(F.first("_others").alias("_others"), F.first("n_words").alias("n_words"),
                   F.first("exact").alias("exact"), F.first("label").alias("label"),
                   F.min("diagonal").alias("first_word"),
                   F.first("pairs").alias("pairs"), F.sum(F.bit_count("mask")).alias("votes"),
                   F.collect_list(F.struct("diagonal", "part", "mask")).alias("_found"))
              .join(F.broadcast(template_weights(documents.sparkSession, notices)), "template", "left"))
    merged = once(merged, "_score", f"if(not exact and votes >= {NOTICE_SHARE} * pairs, {IN_ORDER}, 0L)")
    told = F.expr(f"_score div {TELLING_WEIGHT} = aggregate(weights, 0L, (sum, w) -> sum + w) div {TELLING_WEIGHT}")
    merged = merged.withColumn("share", F.when(F.col("exact"), F.col("votes") / F.col("pairs")).when(
        told, F.col("_score") % TELLING_WEIGHT / F.col("pairs")).otherwise(0.0))
    place, notice = F.struct("label", "first_word"), F.struct("label", "first_word", "share")
    return (merged.groupBy("_row")
            .agg(F.first("_others").alias("_others"), F.first("n_words").alias("n_words"),
                 F.sort_array(F.collect_list(F.when(F.col("exact") & (F.col("share") == 1), place))).alias("places"),
                 F.sort_array(F.collect_list(F.when(~F.col("exact") & (F.col("share") >= NOTICE_SHARE), notice)))
                 .alias("notices"))
            .select(*[F.col(f"_others.`{c}`").alias(c) for c in others], "n_words", "places", "notices"))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """The licences that every document names or carries a notice of."""
    found = find_licenses(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    base, added = F.expr("places.label"), F.expr("notices.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").cast("long").alias("first_word"),
        F.array_max("places.first_word").cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, added)).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
        .alias("score"))
