"""Find license names and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the pairs
of all templates. Each match votes for the diagonal on which the template would
lie, which is the place of the pair in the text less its place in the template.
Words added to or missing from a notice move the votes after them to a
neighbouring diagonal, so diagonals close together are merged. What was found
of a template is a mask with one bit for each pair, which aggregates combine
before anything is shuffled. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What separates words once A-Z are small: ASCII characters that are no letters or digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names, which must stand in a text word for word, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices, of which a large part must stand in a text, and their labels. At most 64 word pairs each.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Share of a notice's word pairs that a text must hold.
LEAST_SHARE = 0.75
#: Diagonals this far apart are merged: a notice may gain or lose so many words.
NEAR = 3


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row for each word pair of a template: hash, left, right, template, label, is_name, pairs, at."""
    rows = []
    for template, (text, label) in enumerate([*NAMES.items(), *NOTICES.items()]):
        words = text.split()
        rows += [
            (left, right, template, label, text in NAMES, len(words) - 1, at)
            for at, (left, right) in enumerate(zip(words, words[1:]))
        ]
    schema = "left string, right string, template int, label string, is_name boolean, pairs int, at int"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("left", "right"))


def small_letters(text: Column) -> Column:
    """A-Z as small letters. Others may change too, but none becomes an ASCII letter or splits a word."""
    kelvin_sign = F.lit("K")  # its small form would be the ASCII k
    return F.lower(F.replace(text, kelvin_sign, F.lit("ß")))


def _votes(docs: DataFrame) -> DataFrame:
    """For each document, template and diagonal, the mask of pairs found; one more row without template for each document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.array_remove(F.split(small_letters(text), GAPS), "")
    words = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), found.alias("words"))
    counted = words.withColumn("n_words", F.size("words"))
    pairs = F.arrays_zip(F.col("words").alias("l"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("r"))
    placed = counted.select("doc_id", "text_hash", "n_words", F.posexplode_outer(pairs).alias("place", "pair"))
    hashed = placed.withColumn("hash", F.xxhash64("pair.l", "pair.r"))
    met = hashed.join(F.broadcast(template_pairs(docs.sparkSession)), "hash", "left")
    same = F.coalesce((F.col("pair.l") == F.col("left")) & (F.col("pair.r") == F.col("right")), F.lit(False))
    first = F.coalesce(F.col("place") == 0, F.lit(True))  # keeps documents in which nothing is found
    vote = lambda column: F.when(same, column)
    return (
        met.where(same | first)
        .groupBy(
            "doc_id",
            "text_hash",
            *[vote(F.col(c)).alias(c) for c in ("template", "label", "is_name", "pairs")],
            vote(F.col("place") - F.col("at")).alias("diagonal"),
        )
        .agg(
            F.max("n_words").alias("n_words"),
            F.bit_or(vote(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at")))).alias("mask"),
        )
    )


def license_places(docs: DataFrame) -> DataFrame:
    """Where templates stand: doc_id, text_hash, n_words, label, is_name, start, share.

    ``start`` is the word, counted from 0, at which the template begins or would
    begin, ``share`` the part of its word pairs found there. Names need all of
    them on one diagonal. Of notices, those diagonals are given that have more
    of the template than their neighbours, whatever their share. A document
    has one more row without label. A null text is empty. Rows with equal
    doc_id and text count as one document; so do such rows without doc_id.
    """
    near = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal").rangeBetween(-NEAR, NEAR)
    own = F.struct(F.bit_count("mask").alias("found"), (-F.col("diagonal")).alias("place"))
    merged = _votes(docs).select(
        "*", F.bit_count(F.bit_or("mask").over(near)).alias("near_found"), (F.max(own).over(near) == own).alias("leads")
    )
    found = F.when(F.col("is_name"), F.bit_count("mask")).otherwise(F.col("near_found"))
    whole_name_or_notice = F.when(F.col("is_name"), found == F.col("pairs")).otherwise(F.col("leads"))
    return merged.where(F.col("template").isNull() | whole_name_or_notice).select(
        "doc_id", "text_hash", "n_words", "label", "is_name", F.col("diagonal").alias("start"), (found / F.col("pairs")).alias("share")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_words, n_names, first_word, last_word, name_labels, labels, score.

    ``n_names`` counts the places of license names, ``first_word`` and
    ``last_word`` are the words at which the first and the last of them begin.
    ``name_labels`` are their labels, ``labels`` also those of notices, both as
    sorted arrays. ``score`` is the largest share found of any template. Nulls
    and repeated rows count as in ``license_places``; other columns are ignored.
    """
    name = F.coalesce("is_name", F.lit(False))
    sure = name | (F.col("share") >= LEAST_SHARE)
    return (
        license_places(docs)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count_if(name).alias("n_names"),
            F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
            F.array_sort(F.collect_set(F.when(name, F.col("label")))).alias("name_labels"),
            F.array_sort(F.collect_set(F.when(sure, F.col("label")))).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("text_hash")
    )
