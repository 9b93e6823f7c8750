"""Finding licence notices: a trained paragraph classifier confirmed by comparison with templates."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.sampling import bounded_sample
from streamlens.session import cut_lineage

# Wording of licence notices by family, as their publishers recommend it.
TEMPLATES = {
    "apache": [
        "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ],
    "mit": [
        "MIT License", "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "bsd": [
        "BSD License", "SPDX-License-Identifier: BSD-3-Clause",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "gpl": [
        "GNU General Public License", "GPL", "GPLv3", "SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL, version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "GNU Lesser General Public License", "LGPL", "LGPLv3", "SPDX-License-Identifier: LGPL-2.1-or-later",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
    ],
    "mpl": [
        "Mozilla Public License", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "CC BY 4.0", "Creative Commons Attribution 4.0",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "agpl": [
        "GNU Affero General Public License", "AGPL", "AGPLv3", "SPDX-License-Identifier: AGPL-3.0-or-later",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "isc": [
        "ISC License", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "public-domain": [
        "Released into the public domain.", "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}
# Everyday sentences that use the same words without being a notice.
OTHER_USES = [
    "She renewed her driving license in March.", "The general public was free to visit the museum.",
    "The council granted permission to build a library.", "Their version of the source was published later.",
    "The apache helicopter landed under cover of night.", "Students from MIT released a new work.",
    "Redistribution of wealth is a common theme.", "Without permission no person may use this road.",
    "The pub lost its license to sell drinks.", "A creative work needs time and attribution of credit.",
]
BACKGROUND_ROWS = 2_000
MIN_SIMILARITY = 0.5

_WORD = r"[a-z]+"
# A line break inside a sentence, with the comment signs that start the next line.
_WRAP = r"(?<=[\p{L}\p{N},;()'\"-])[ \t\r]*\n[ \t]*(?:[#*;]+|//+)?[ \t]*(?=[\p{L}\p{N}(\"'])"


def ngrams(text: str) -> list[str]:
    """The distinct words and word pairs of a paragraph, without numbers."""
    words = re.findall(_WORD, text.lower().replace("licenc", "licens"))
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


def cue_words(min_similarity: float, background: list[str]) -> list[str]:
    """Words one of which every paragraph holds that is similar enough to a template.

    The commonest words of the background are left out first, as long as what
    remains of each template without the cue words is too little to reach the
    similarity. So no notice is lost, and few other paragraphs are looked at.
    """
    common = Counter(w for text in background for w in re.findall(_WORD, text.lower()))
    templates = [[set(g.split()) for g in ngrams(t)] for notices in TEMPLATES.values() for t in notices]
    cues = set().union(*(g for grams in templates for g in grams))
    for word in sorted(cues, key=lambda w: (-common[w], len(w), w)):
        fewer = cues - {word}
        if all(sum(not g & fewer for g in grams) < min_similarity * len(grams) for grams in templates):
            cues = fewer
    return sorted(cues)


def similarity(text: str) -> float:
    """The largest share of a template's n-grams that the text covers."""
    own = set(ngrams(text))
    return max(len(own.intersection(g)) / len(g) for notices in TEMPLATES.values() for g in map(ngrams, notices))


def train(background: list[str], steps: int = 400, rate: float = 2.0, decay: float = 1e-4,
          seed: int = 3) -> tuple[dict[str, list[float]], list[float], float]:
    """Fit a softmax regression over n-grams; class 0 is unknown.

    Notices are learned whole and with words dropped at random. Returns the
    weights by n-gram, the biases, and the least probability at which a family
    is believed: above that of every held-out paragraph of the background.
    """
    random = np.random.default_rng(seed)
    families = list(TEMPLATES)
    texts = [(t, 0) for t in OTHER_USES + background[::2]]
    for k, notices in enumerate(TEMPLATES.values(), 1):
        for notice in notices:
            words = notice.split()
            texts += [(notice, k)] * 4
            texts += [(" ".join(w for w in words if random.random() > 0.1) or notice, k) for _ in range(8)]
    names = {g: i for i, g in enumerate(sorted({g for t, k in texts if k for g in ngrams(t)}))}

    def rows(of: list[str]) -> np.ndarray:
        out = np.zeros((len(of), len(names)))
        for i, text in enumerate(of):
            known = [names[g] for g in ngrams(text) if g in names]
            out[i, known] = 1 / np.sqrt(max(len(ngrams(text)), 1))
        return out

    x, y = rows([t for t, _ in texts]), np.eye(len(families) + 1)[[k for _, k in texts]]
    share = (1 / y.sum(axis=0))[y.argmax(axis=1), None] / y.shape[1]
    weights, bias = np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])

    def probabilities(of: np.ndarray) -> np.ndarray:
        z = np.exp(of @ weights + bias - (of @ weights + bias).max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    for _ in range(steps):
        error = (probabilities(x) - y) * share
        weights -= rate * 20 * (x.T @ error + decay * weights / len(names))
        bias -= rate * error.sum(axis=0)
    held_out = probabilities(rows(background[1::2] or [""]))[:, 1:].max()
    return {g: weights[i].tolist() for g, i in names.items()}, bias.tolist(), float(min(max(0.5, held_out), 0.9))


def _ngrams(paragraph: Column) -> Column:
    words = F.regexp_extract_all(F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens")), F.lit(_WORD), 0)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    background_rows: int = BACKGROUND_ROWS, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per licence notice: id, paragraph (its number from 0), family, probability, similarity, notice.

    Paragraphs are the lines of a text; lines that a sentence is wrapped over
    are one. A family is reported when the
    classifier believes it and the paragraph covers at least ``min_similarity``
    of the n-grams of one of the family's templates. The classifier learns what
    is no notice from the first lines of about ``background_rows`` documents;
    all paragraphs of all documents are scanned. Null and empty texts hold no
    notices, repeated rows are reported alike, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = bounded_sample(rows, "id", background_rows).select(F.substring_index("text", "\n", 1).alias("line"))
    background = sorted(r.line for r in sample.where("length(line) < 5000").collect() if similarity(r.line) < min_similarity)
    weights, bias, believed = train(background)
    families = list(TEMPLATES)
    model = F.broadcast(spark.createDataFrame(list(weights.items()), "ngram string, weights array<double>"))
    templates = F.broadcast(spark.createDataFrame(
        [(k, n, len(ngrams(t)), g) for k, notices in TEMPLATES.items() for n, t in enumerate(notices)
         for g in ngrams(t)], "family string, template int, size int, ngram string"))

    words = "|".join(cue_words(min_similarity, background)).replace("licens", "licen[cs]")
    cues = f"(?i)(?<![a-z])(?:{words})(?![a-z])"
    notices = cut_lineage(
        rows.where(F.col("text").rlike(cues))
        .select("id", F.monotonically_increasing_id().alias("row"),
                F.posexplode(F.split(F.regexp_replace("text", _WRAP, " "), "\n")))
        .where(F.col("col").rlike(cues)).select("id", "row", F.col("pos").alias("paragraph"), F.col("col").alias("notice")),
        "notices")
    grams = notices.withColumn("ngrams", _ngrams(F.col("notice"))).select(
        "*", F.size("ngrams").alias("n"), F.explode("ngrams").alias("ngram")).drop("ngrams")
    key = ["id", "row", "paragraph", "notice"]
    scores = F.array(*[F.lit(bias[k]) + F.sum(F.col("weights")[k]) / F.sqrt(F.first("n")) for k in range(len(bias))])
    own = F.slice("scores", 2, len(families))
    predicted = (
        grams.join(model, "ngram").groupBy(*key).agg(scores.alias("scores"))
        .select(*key, "scores", F.array_max(own).alias("best"))
        .select(*key, F.element_at(F.array(*map(F.lit, families)), F.array_position(own, F.col("best")).cast("int")).alias("family"),
                (1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("best")))).alias("probability"))
        .where(F.col("probability") > believed))
    covered = (grams.join(templates, "ngram").groupBy(*key, "family", "template")
               .agg((F.count(F.lit(1)) / F.first("size")).alias("similarity"))
               .groupBy(*key, "family").agg(F.max("similarity").alias("similarity")))
    return (predicted.join(covered, [*key, "family"]).where(F.col("similarity") >= min_similarity)
            .select(F.col("id").alias(id_col), "paragraph", "family", "probability", "similarity", "notice"))
