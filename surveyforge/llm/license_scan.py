"""Licence notices in documents, found by diagonal voting.

1. Every three neighbouring words of every text are hashed and joined to the places of the same words
   in the known phrases.
2. Hits of one phrase at the same distance between text and phrase lie on one diagonal. They are
   gathered by diagonal as a bit mask of the phrase's words, however long the text is.
3. Neighbouring diagonals are merged, as words may have been added or dropped in between.
4. What remains is a place if it covers all words of an exact phrase, or enough words of a notice
   within about the notice's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyforge.llm.words import sequence_hashes, slices, text_buffer, word_hashes

GRAM = 3
#: The words of a phrase are bits of a long.
LONGEST = 62
#: Word triples of all phrases up to which they are sent to every task.
BROADCAST_ROWS = 1_000_000

#: Phrases that name a licence by themselves, word for word.
NAMES = {
    "mit": ["under the MIT license"],
    "apache-2": ["Apache License, Version 2"],
    "cc-by-nc": ["CC BY-NC"],
}
#: Sentences of the licences' own notices, which texts often change a little.
NOTICES = {
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "bsd": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl-3": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-3": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Bytes of words as they are, all others as spaces: ASCII letters, digits and everything beyond ASCII.
WORD_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def word_grams(texts: pa.Array) -> pa.Array:
    """A list per text with the hash of the ``GRAM`` words from each word on; 0 where the text ends before."""
    parts = []
    for piece in slices(texts):
        raw, bounds = text_buffer(piece)
        words, _, _, rows = word_hashes(WORD_BYTES[raw], bounds)
        grams = sequence_hashes(words, GRAM)
        for back in range(1, GRAM):
            grams[np.maximum(rows[1:] - back, rows[:-1])[np.diff(rows) > 0]] = 0
        parts.append(pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(grams.view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _phrase_grams(docs: DataFrame, names: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """``gram``, its place ``there`` in the phrase, and the phrase's ``phrase`` number, ``label``, ``size`` and ``exact``."""
    phrases = [(label, text, exact) for group, exact in ((names, True), (notices, False)) for label, texts in group.items() for text in texts]
    rows = []
    for number, ((label, text, exact), grams) in enumerate(zip(phrases, word_grams(pa.array([p[1] for p in phrases], pa.string())), strict=True)):
        grams = grams.as_py()
        size = len(grams)
        if not GRAM <= size <= LONGEST:
            raise ValueError(f"a phrase needs {GRAM} to {LONGEST} words: {text!r}")
        rows += [(gram, there, number, label, size, exact) for there, gram in enumerate(grams[:size - GRAM + 1])]
    table = docs.sparkSession.createDataFrame(rows, "gram long, there int, phrase int, label string, size int, exact boolean")
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: Mapping[str, Sequence[str]] = NAMES,
                   notices: Mapping[str, Sequence[str]] = NOTICES, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``text_hash``, ``n_words`` and ``places``.

    ``places`` holds ``start`` and ``end`` (words, from 0), ``label``, ``exact`` and ``coverage`` (share of the
    phrase's words that stand there) of each place, in order. Exact phrases count wherever they stand. Of
    notices that overlap, the one with the greatest coverage stays; each covers ``percent`` or more.

    Words are runs of letters and digits, with everything beyond ASCII as a letter. A null or empty text
    has no words and no places. Rows that repeat id and text give one row; a null id is an id like any
    other. Other columns are ignored. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = word_grams(batch.column(2))
            yield pa.record_batch([batch.column(0), batch.column(1), grams.value_lengths(), grams], ["id", "text_hash", "n_words", "grams"])

    texts = docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(
        hashed, f"id {kind}, text_hash long, n_words int, grams array<long>")
    known = _phrase_grams(docs, names, notices)
    document = ["id", "text_hash", "n_words"]
    # A text without hits leaves one row, as all its words fall into the group without a phrase.
    diagonals = (
        texts.select(*document, F.posexplode_outer("grams").alias("at", "gram"))
        .join(known, "gram", "left")
        .groupBy(*document, "phrase", (F.col("at") - F.col("there")).alias("diagonal"))
        .agg(F.expr("bit_or(shiftleft(1L, there))").alias("hits"), F.min("at").alias("start"), (F.max("at") + GRAM).alias("end")))
    about = known.select("phrase", "label", "size", "exact").distinct()
    by_phrase = Window.partitionBy(*document, "phrase").orderBy("diagonal")
    merged = (
        diagonals.join(F.broadcast(about), "phrase", "left")
        .withColumn("apart", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_phrase) > F.when(F.col("exact"), 0).otherwise(
            F.greatest(F.lit(2), F.expr("size div 5"))), F.lit(True)))
        .withColumn("stretch", F.sum(F.col("apart").cast("int")).over(by_phrase))
        .groupBy(*document, "phrase", "label", "size", "exact", "stretch")
        .agg(F.expr("bit_or(hits)").alias("hits"), F.min("start").alias("start"), F.max("end").alias("end")))
    covered = reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft("hits", k) for k in range(GRAM)])
    checked = merged.withColumn("coverage", F.bit_count(covered) / F.col("size")).withColumn("holds", F.coalesce(
        F.when(F.col("exact"), F.col("coverage") == 1)
        .otherwise((100 * F.col("coverage") >= percent) & (100 * (F.col("end") - F.col("start")) <= (200 - percent) * F.col("size"))), F.lit(False)))
    # Notices of related licences differ in a word or two: the better match within a notice's length wins.
    around = Window.partitionBy(*document, "notice").orderBy("start").rangeBetween(-LONGEST // 2, LONGEST // 2)
    best = (
        checked.withColumn("notice", F.col("holds") & ~F.col("exact"))
        .withColumn("rank", F.struct("coverage", "size", "label"))
        .withColumn("best", ~F.coalesce("notice", F.lit(False)) | (F.max("rank").over(around) == F.col("rank"))))
    place = F.when(F.col("holds") & F.col("best"), F.struct("start", "end", "label", "exact", "coverage"))
    return best.groupBy(*document).agg(F.sort_array(F.collect_list(place)).alias("places")).withColumnRenamed("id", id_col)
