"""Find licence texts in documents by voting on diagonals.

Documents and licence templates are both cut into rolling word pairs. A pair
that a document has at word d and a template at word t votes for the diagonal
d - t: a copied passage puts all its votes on one diagonal, and an edited one
on a few neighbouring diagonals, which are merged. A merged span counts when
it covers enough of its template. Short phrases are templates too; they must
stand complete, on a single diagonal.

All of it is DataFrame expressions. Templates are a fixed, small table, so
they may be broadcast. A null text has no words. Rows that repeat stay
repeated.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.frames import name_of

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Standard notices of common licences, and their labels.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
#: Pairs of these words stand everywhere and tell nothing about a place in a template.
FUNCTION_WORDS = "a all and any at by for in is it of on or that the this to was with you".split()
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Neighbouring diagonals at most this far apart belong to one span (words added or left out).
MERGED_DIAGONALS = 3
#: Share of a notice's word pairs that a span must hold.
LEAST_COVERAGE = 0.5
#: Integers of 64 bits that hold which pairs of a template a span has; templates have at most 64 pairs for each.
PAIR_SETS = 2


def _pair(words: Column, at: Column) -> Column:
    return F.xxhash64(F.get(words, at), F.get(words, at + 1))


def _bits(nth: str) -> list[Column]:
    """A pair's number as one bit of ``PAIR_SETS`` integers; a pair that repeats in a text sets the same bit."""
    one = F.lit(1).cast("long")
    return [F.when(F.floor(F.col(nth) / 64) == i, F.call_function("shiftleft", one, F.col(nth) % 64)).otherwise(F.when(F.col(nth).isNotNull(), F.lit(0).cast("long"))) for i in range(PAIR_SETS)]


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every telling word pair of the templates: its hash, template, label, place, and the template's number of pairs."""
    rows = []
    for exact, texts in ((True, [(v, k) for k, v in PHRASES.items()]), (False, list(NOTICES.items()))):
        for label, text in texts:
            words = [w for w in re.split(SEPARATORS, text.lower()) if w]
            pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if not {a, b} <= set(FUNCTION_WORDS)]
            rows += [(f"{label}:{'phrase' if exact else 'notice'}", label, exact, i, n, len(pairs), a, b) for n, (i, a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, place int, nth_pair int, pairs int, a string, b string")
    return table.select(F.xxhash64("a", "b").alias("pair"), "template", "label", "exact", "place", "nth_pair", "pairs")


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``spans``: label, exact, start (word from 0) and coverage of each licence found."""
    templates = template_pairs(docs.sparkSession)
    known = [r.pair for r in templates.select("pair").distinct().collect()]
    # Lower-casing other letters than A-Z moves no word boundary and makes no letter of the templates.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(name_of(text_col)), F.lit(""))), SEPARATORS), "")
    others = F.struct(F.lit(1).alias("one"), *[F.col(name_of(c)) for c in docs.columns if c not in (text_col, "n_words", "spans")])
    rolled = docs.select(F.monotonically_increasing_id().alias("row"), others.alias("others"), words.alias("words"))
    # Pairs that no template holds would find no partner in the join, so they are left out at once.
    hits = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), _pair(F.col("words"), i).alias("pair"))),
        lambda x: x["pair"].isin(known),
    )
    votes = (
        rolled.select("row", "others", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
        .select("row", "others", "n_words", F.posexplode_outer("hits").alias("nth", "hit"))
        .select("row", F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("others")).alias("others"), "n_words", "hit.at", "hit.pair")
        .join(F.broadcast(templates), "pair", "left")
    )
    diagonals = votes.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.first("others", ignorenulls=True).alias("others"),
        *[F.first(c).alias(c) for c in ("n_words", "label", "exact", "pairs")],
        F.count("place").alias("votes"),
        *[F.bit_or(bit).alias(f"held{i}") for i, bit in enumerate(_bits("nth_pair"))],
    )
    # A phrase keeps to its diagonal; a notice's diagonals are joined while the next one is near.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MERGED_DIAGONALS)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("row", "template", "span")
        .agg(
            F.first("others", ignorenulls=True).alias("others"),
            *[F.first(c).alias(c) for c in ("n_words", "label", "exact")],
            F.max_by("diagonal", "votes").alias("start"),
            (sum(F.bit_count(F.bit_or(f"held{i}")) for i in range(PAIR_SETS)) / F.first("pairs")).alias("coverage"),
        )
    )
    holds = F.col("label").isNotNull() & (F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERAGE))
    return (
        spans.groupBy("row")
        .agg(
            F.first("others", ignorenulls=True).alias("others"),
            F.first("n_words").alias("n_words"),
            F.sort_array(F.collect_list(F.when(holds, F.struct("start", "label", "exact", "coverage")))).alias("spans"),
        )
        .select("others.*", "n_words", "spans")
        .drop("one")
    )
