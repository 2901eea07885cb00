"""Find licence notices by letting shared word sequences vote for where a template lies.

Every run of four words is hashed and joined to the places where it stands in
the templates.  Matches of one copy lie on one diagonal (place in the text minus place in the
template), or on neighbouring ones where words were added or lost.
Neighbouring diagonals are merged, and a span counts if its matches cover
most of the template's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.rolling import joined, pieces, shingle_hashes, word_hashes, word_spans
from squall.llm.store import written
from squall.sources.tables import read_table

K = 4
GAP = 3
LEAST_COVERED = 0.8

# Phrases whose words, one after another, give a label wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices by which works name their licence, one or more for each label.
# Where licences share their wording, only the words that tell them apart are listed.
TEMPLATES = [
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsl-1.0", "Boost Software License, Version 1.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("epl", "under the terms of the Eclipse Public License"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case (letters, digits, anything beyond ASCII), and the first of each text."""
    data, offsets = joined(texts)
    data = _LOWER[data]
    start, end, first = word_spans(data, offsets, _WORD)
    return word_hashes(data, start, end), first


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        hashes, first = words(batch.column("text"))
        grams = shingle_hashes(hashes, K)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(grams)]
        place = np.arange(len(grams)) - first[row]
        inside = np.flatnonzero(place + K <= np.diff(first)[row])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row[inside])), pa.array(place[inside]), pa.array(grams[inside].view(np.int64))],
            ["id", "place", "gram"])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wanted = [(label, words(pa.array([phrase]))[0]) for phrase, label in PHRASES.items()]
    for batch in pieces(batches, "text"):
        hashes, first = words(batch.column("text"))
        places = []
        for nth, (_, phrase) in enumerate(wanted):
            there = np.ones(max(0, len(hashes) - len(phrase) + 1), bool)
            for i, word in enumerate(phrase):
                there &= hashes[i : i + len(there)] == word
            at = np.flatnonzero(there)
            row = np.searchsorted(first, at, "right") - 1
            inside = at + len(phrase) <= first[row + 1]
            places.append(np.stack([row[inside], (at - first[row])[inside], np.full(inside.sum(), nth)]))
        rows = {}
        for row, place, nth in np.concatenate(places, 1).T.tolist():
            rows.setdefault(row, []).append((place, wanted[nth][0]))
        found = [rows.get(i, []) for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(np.diff(first), pa.int64()), pa.array([len(x) for x in found], pa.int64()),
            pa.array([min(x)[0] if x else None for x in found], pa.int64()),
            pa.array([max(x)[0] if x else None for x in found], pa.int64()),
            pa.array([sorted({y for _, y in x}) for x in found], pa.list_(pa.string())),
        ], ["id", "n_words", "n_base", "first_word", "last_word", "base"])


def _known(templates: DataFrame) -> DataFrame:
    """The word runs of a table of templates: gram, template, label, at, n_template."""
    rows = templates.where("label is not null").select(F.xxhash64("label", "text").alias("id"), "label", "text").distinct()
    grams = rows.mapInArrow(_grams, "id long, place long, gram long")
    sizes = grams.groupBy("id").agg((F.max("place") + K).alias("n_template"))
    # Written, so that its size is known and decides how it is joined.
    return written(grams.join(sizes, "id").join(rows.select("id", "label"), "id").select(
        "gram", F.col("id").alias("template"), "label", F.col("place").alias("at"), "n_template"), "licence-templates")


def _listed(spark: SparkSession) -> DataFrame:
    """``TEMPLATES`` in the same form."""
    listed = []
    for nth, (label, text) in enumerate(TEMPLATES):
        hashes = words(pa.array([text]))[0]
        listed += [(int(gram), nth, label, place, len(hashes)) for place, gram in
                   enumerate(shingle_hashes(hashes, K).view(np.int64))]
    # A few hundred rows, since the templates are part of this module.
    return F.broadcast(spark.createDataFrame(listed, "gram long, template int, label string, at int, n_template int"))


def find_notices(docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans that follow a template: id, label, first_place and end_place in words, covered (share of the template's words).

    ``templates`` is a table of any size (label, text) with notices or whole
    licences, ``TEMPLATES`` by default.  Those without a label or with fewer than ``K`` words match nothing.
    """
    known = _listed(docs.sparkSession) if templates is None else _known(templates)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grams = rows.mapInArrow(_grams, f"id {rows.schema['id'].dataType.simpleString()}, place long, gram long")
    votes = grams.join(known, "gram").withColumn("diagonal", F.col("place") - F.col("at"))
    diagonals = votes.groupBy("id", "template", "label", "n_template", "diagonal").agg(
        F.collect_set("at").alias("at"), F.min("place").alias("first"), F.max("place").alias("last"))
    in_order = Window.partitionBy("id", "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > GAP, F.lit(True)).cast("int")
    spans = (diagonals.withColumn("new", new).withColumn("span", F.sum("new").over(in_order))
             .groupBy("id", "template", "label", "n_template", "span")
             .agg(F.flatten(F.collect_list("at")).alias("at"), F.min("first").alias("first_place"),
                  (F.max("last") + K).alias("end_place")))
    touched = F.size(F.array_distinct(F.flatten(F.transform("at", lambda x: F.sequence(x, x + (K - 1))))))
    return (spans.withColumn("covered", touched / F.col("n_template")).where(F.col("covered") >= LEAST_COVERED)
            .select(F.col("id").alias(id_col), "label", "first_place", "end_place", "covered"))


def label_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: DataFrame | None = None) -> DataFrame:
    """Licence labels of every row, from fixed phrases and from notices; see ``find_notices``.

    Null and empty texts have no words and no labels.  Rows that share an id share the labels from notices.
    ``score`` is 1 where a phrase was found, else the largest covered share of a notice.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    base = rows.mapInArrow(_phrases, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_base long, "
                                     "first_word long, last_word long, base array<string>")
    notices = (find_notices(rows, templates, "id").groupBy(F.col("id").alias("found"))
               .agg(F.collect_set("label").alias("more"), F.max("covered").alias("covered")))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return base.join(notices, base["id"].eqNullSafe(notices["found"]), "left").select(
        F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence labels of all documents."""
    return label_licences(read_table(spark, data_dir, "documents"))
