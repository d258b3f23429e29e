"""Find license notices in documents, native to Spark's own functions.

Notices are compared as sets of five-word shingles, lower-cased and without punctuation.

Retrieval.  A text is cut into overlapping windows, and so is every template, at each of its
shingles.  Short templates (under LONG_TEMPLATE shingles) are retrieved by windows of a single
shingle; longer ones by windows of 16 shingles, 8 apart, through MinHash signatures of four
bands of one row.  A copied notice always holds a window equal to one of its template's, which
collides for certain; a window of similarity 0.8 collides with probability 0.998.

Verification.  A template matches when at least 0.8 of its shingles, compared as text, occur in
the document.  The templates are few and fixed, so their window keys are constants of the plan;
only documents with a hit are looked at again.

Defined results: null and blank texts hold no notice; repeated rows match one by one; a null id
stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.expressions import let

SHINGLE_WORDS = 5
# ASCII characters other than letters and digits.
NO_WORD = r"[\x00-/:-@\[-`{-\x7F]+"
CONTAINMENT = 0.8
WINDOW = 16
STRIDE = 8
LONG_TEMPLATE = WINDOW + STRIDE - 1
BANDS = 4

# Texts of common license notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0 (reference)": "Licensed under the Apache License, Version 2.0",
    "MIT (reference)": "Released under the MIT License",
    "GPL-3.0 (reference)": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0 (reference)": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0 (reference)":
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0 (reference)":
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version. This program is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU General Public License for more details.""",
}


def plain_words(text: Column) -> Column:
    """Lower-cased words without ASCII punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def _starts(ws: Column) -> Column:
    return F.when(F.size(ws) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(ws) - (SHINGLE_WORDS - 1))) \
        .otherwise(F.array().cast("array<int>"))


def shingle_texts(ws: Column) -> Column:
    """The five-word shingles of a word array, as texts."""
    return let(ws, lambda w: F.transform(_starts(w), lambda i: F.array_join(F.slice(w, i, SHINGLE_WORDS), " ")))


def _shingle_hashes(ws: Column) -> Column:
    return let(ws, lambda w: F.transform(_starts(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))


def band_keys(hashes: Column, stride: int) -> Column:
    """Keys of the bands of all windows of WINDOW shingles, ``stride`` apart.

    The smallest value after an exclusive-or with a constant is a MinHash of values that are
    hashes already.
    """
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1), F.lit(stride))) \
        .otherwise(F.array().cast("array<int>"))

    def keys(window: Column) -> Column:
        masks = [F.xxhash64(F.lit(band)) for band in range(BANDS)]
        return F.array(*[F.xxhash64(F.lit(band), F.array_min(F.transform(window, lambda x, m=mask: x.bitwiseXOR(m))))
                         for band, mask in enumerate(masks)])

    return F.flatten(F.transform(starts, lambda i: let(F.slice(hashes, i, WINDOW), keys)))


def template_keys(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """One row per template: license, its distinct shingles, and the window keys that retrieve it."""
    rows = F.explode(F.create_map(*[F.lit(x) for item in templates.items() for x in item]))
    table = spark.range(1).select(rows.alias("license", "text")).withColumn("ws", plain_words(F.col("text")))
    hashes = _shingle_hashes(F.col("ws"))
    return table.select(
        "license", F.array_distinct(shingle_texts(F.col("ws"))).alias("shingles"),
        let(hashes, lambda h: F.when(F.size(h) < LONG_TEMPLATE, h).otherwise(band_keys(h, 1))).alias("keys"))


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, key: str = "doc_id",
                  text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """The license notices that documents contain: id, ``license`` and ``containment``."""
    known = template_keys(docs.sparkSession, templates)
    wanted = sorted({k for row in known.select("keys").collect() for k in row["keys"]})
    constants = F.split(F.lit(",".join(map(str, wanted))), ",").cast("array<long>")
    hashes = _shingle_hashes(plain_words(F.col(text)))
    hits = let(hashes, lambda h: F.array_intersect(F.concat(h, band_keys(h, STRIDE)), constants))
    found = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"), hits.alias("hits"))
             .where(F.size("hits") > 0).withColumn("own", shingle_texts(plain_words(F.col("text")))))
    share = F.size(F.array_intersect("shingles", "own")) / F.size("shingles")
    return (found.join(F.broadcast(known), F.arrays_overlap("hits", "keys"))
            .select(F.col("id").alias(key), "license", share.alias("containment"))
            .where(F.col("containment") >= containment))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every row of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
