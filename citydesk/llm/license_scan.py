"""License texts found through a positional index of their rarest words.

Templates are passages of licence texts, and short phrases that name a licence.  Their longer words
are indexed with their places.  A document is compared with the templates of which it holds enough
words: the rarest of these are looked up first, the others are aligned with them by relative
position, and a passage only counts with its key phrase inside.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.text import lower_ascii, whole_text
from citydesk.session import work_root

#: Phrases whose places are counted.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Passages of licence texts as their label, a key phrase that they must hold, and the passage.
PASSAGES = [
    (
        "mit",
        "to deal in the software without restriction",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions""",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    ),
    (
        "bsd",
        "redistributions of source code must retain",
        """Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer""",
    ),
    (
        "isc",
        "for any purpose with or without fee is hereby granted",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies""",
    ),
    (
        "zlib",
        "to alter it and redistribute it freely",
        """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions""",
    ),
    (
        "unlicense",
        "free and unencumbered software released into the public domain",
        """This is free and unencumbered software released into the public domain""",
    ),
    (
        "bsl",
        "to any person or organization obtaining a copy",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce,
        display, distribute, execute, and transmit the Software""",
    ),
    (
        "apache",
        "except in compliance with the license",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License
        at""",
    ),
    (
        "gpl",
        "terms of the gnu general public license",
        """you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation""",
    ),
    (
        "lgpl",
        "terms of the gnu lesser general public license",
        """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        published by the Free Software Foundation""",
    ),
    (
        "agpl",
        "terms of the gnu affero general public license",
        """you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as
        published by the Free Software Foundation""",
    ),
    (
        "mpl",
        "subject to the terms of the mozilla public license",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "epl",
        "terms of the eclipse public license",
        """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License""",
    ),
    (
        "cc-by",
        "licensed under a creative commons attribution",
        """This work is licensed under a Creative Commons Attribution 4.0 International License""",
    ),
]

#: What stands between words, once A-Z are lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Shorter words of passages are common in any text and aren't indexed.
LONG = 6


def words_of(text: str) -> list[str]:
    lower = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [word for word in re.split(BETWEEN, lower) if word]


def _templates() -> list[dict]:
    """Label, key phrase (none for a phrase, which has to be there word for word), length, indexed
    words with their places, and how many of these words a document must hold."""
    phrases = [(label, None, phrase) for phrase, label in PHRASES.items()]
    out = []
    for number, (label, key, text) in enumerate([*phrases, *PASSAGES]):
        words = words_of(text)
        placed = [(w, i) for i, w in enumerate(words) if key is None or len(w) >= LONG]
        held = {w for w, _ in placed}
        out.append({"number": number, "label": label, "key": key, "length": len(words), "placed": placed, "held": sorted(held), "need": len(held) if key is None else (len(held) + 1) // 2})
    return out


def _postings(templates: list[dict], idf: dict[str, float]) -> list[tuple]:
    """A row per indexed word and place, with its share of the template's rarity and the
    template's words from the rarest on."""
    rows = []
    for t in templates:
        rarest, total = sorted(t["held"], key=lambda w: (-idf[w], w)), sum(idf[w] for w, _ in t["placed"])
        rows += [(w, t["number"], place, idf[w] / total, len(t["placed"]), t["label"], t["key"], t["length"], rarest) for w, place in t["placed"]]
    return rows


def scan_licenses(docs: DataFrame, share: float = 0.4, leads: int = 3) -> DataFrame:
    """Licences per row of ``docs``, on texts with A-Z lower-cased; null counts as empty.

    Returns doc_id, n_words, n_base (all places of ``PHRASES``), first_word and last_word (the
    smallest and largest word number at which one starts, else null), base_labels, labels (with
    those of ``PASSAGES``), and score: 0.5 if a licence is only named, more the more of a passage
    is there, up to 1; 0 without either.

    A passage is found where words that make up ``share`` of its rarity stand at their places,
    one of them among the ``leads`` rarest that the document holds, and its key phrase with them.
    """
    work_root(docs.sparkSession)
    templates = _templates()
    vocabulary = sorted({w for t in templates for w in t["held"]})
    strings = lambda words: F.array(*map(F.lit, words))
    wanted = F.array(*(F.struct(F.lit(t["number"]).alias("number"), strings(t["held"]).alias("held"), F.lit(t["need"]).alias("need")) for t in templates))
    placed = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at")))),
        lambda x: x.isNotNull(),
    )
    near = F.transform(F.filter(wanted, lambda t: F.size(F.array_intersect(t["held"], "held")) >= t["need"]), lambda t: t["number"])
    index = (
        docs.select("doc_id", F.array_remove(F.split(lower_ascii(whole_text()), BETWEEN), "").alias("words"))
        .withColumn("held", F.array_intersect("words", strings(vocabulary)))
        .withColumn("near", F.when(F.size("held") > 1, near).otherwise(F.array().cast("array<int>")))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "held",
            "near",
            F.when(F.size("near") > 0, placed).alias("hits"),
            F.when(F.array_max("near") >= len(PHRASES), F.col("words")).alias("words"),
        )
        .checkpoint()
    )
    # One row per indexed word comes to the driver.
    df = {r["word"]: r["count"] for r in index.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    rows = index.count()
    idf = {w: math.log(1 + (1 + rows) / (1 + df.get(w, 0))) for w in vocabulary}
    postings = docs.sparkSession.createDataFrame(
        _postings(templates, idf),
        "word string, template int, place int, share double, size int, label string, key string, length int, rarest array<string>",
    )
    first = F.slice(F.array_intersect("rarest", "held"), 1, leads)
    aligned = (
        index.select("row", "held", "near", F.explode("hits").alias("hit"))
        .select("row", "held", "near", F.col("hit.word").alias("word"), F.col("hit.at").alias("at"))
        .join(F.broadcast(postings), "word")
        .where(F.array_contains("near", F.col("template")))
        .groupBy("row", "template", "size", "label", "key", "length", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.count("*").alias("found"), F.sum("share").alias("share"), F.bool_or(F.array_contains(first, F.col("word"))).alias("led"))
        .where("led")
        .where(F.when(F.col("key").isNull(), F.col("found") == F.col("size")).otherwise(F.col("share") >= share))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "label", "key", "length", "share")).alias("places"))
    )

    def verified(place: Column) -> Column:
        """Whether the key phrase stands where the passage does, give or take ten words."""
        begin = F.greatest(place["start"] - 9, F.lit(1))
        around = F.array_join(F.slice("words", begin, place["length"] + 20), " ")
        return place["key"].isNull() | F.contains(F.concat(F.lit(" "), around, F.lit(" ")), F.concat(F.lit(" "), place["key"], F.lit(" ")))

    places = F.coalesce(F.filter("places", verified), F.array().cast("array<struct<start:int,label:string,key:string,length:int,share:double>>"))
    joined = index.select("row", "doc_id", "n_words", "words").join(aligned, "row", "left").select("doc_id", "n_words", places.alias("places"))
    base = F.filter("places", lambda p: p["key"].isNull())
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    scores = F.transform("places", lambda p: F.when(p["key"].isNull(), 0.5).otherwise(0.5 + F.least(p["share"], F.lit(1.0)) / 2))
    return joined.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )
