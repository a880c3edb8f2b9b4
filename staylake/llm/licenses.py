"""Licence statements in text, found by a trained paragraph classifier.

A logistic regression over hashed words and word pairs names the licence family of a
paragraph.  It learns from the phrasing of well-known notices and licence texts, and from
ordinary paragraphs of the corpus, which form the class of unknown text.  A prediction
counts if its probability reaches a threshold calibrated on paragraphs kept from training,
and if the paragraph has the words of one of that family's names or clauses.
Everything is DataFrame or Spark ML code on the JVM.

A paragraph is a line, with the lines after it for as long as a name or clause runs on
over the line break.  Only paragraphs that speak of licences (with a word such as
"licence" or "copyright") or have the words of a clause are classified: all others would
miss the second condition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.graph import stored
from staylake.session import checkpoint_root

UNKNOWN = "unknown"

# The names each family goes by in notices.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"),
    "MIT": ("MIT License", "MIT licence", "terms of the MIT License", "Expat (MIT) license"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause licence", "BSD-style license"),
    "GPL": ("GNU General Public License, version 3", "GNU General Public License version 2", "GNU GPL v3",
            "GPL-3.0 license", "GNU General Public License"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL version 2.1", "LGPL-3.0 license"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0 license"),
    "MPL": ("Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0 license"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY 3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA 3.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License", "CC-BY-NC 3.0"),
    "CC0": ("CC0 1.0", "CC0 public domain dedication", "Creative Commons Zero licence"),
    "proprietary": ("All rights reserved", "proprietary license, all rights reserved"),
}
# What the licence texts themselves say, which need not name the licence.
CLAUSES = {
    "Apache-2.0": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"as is\" basis, without warranties or conditions of any kind, either express or implied.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or "
        "Object form."),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "You may convey verbatim copies of the Program's source code as you receive it, in any medium, provided that you "
        "conspicuously and appropriately publish on each copy an appropriate copyright notice."),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation.",
        "You may convey a Combined Work under terms of your choice that, taken together, effectively do not restrict "
        "modification of the portions of the Library contained in the Combined Work and reverse engineering for debugging "
        "such modifications."),
    "AGPL": (
        "If you modify the Program, your modified version must prominently offer all users interacting with it remotely "
        "through a computer network an opportunity to receive the Corresponding Source of your version.",),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",),
    "CC-BY": (
        "You must give appropriate credit, provide a link to the license, and indicate if changes were made. You may do so in "
        "any reasonable manner, but not in any way that suggests the licensor endorses you or your use.",),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction,",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in "
        "an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or "
        "other dealings in the software."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
        "purpose are disclaimed.",
        "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, "
        "exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; "
        "loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether "
        "in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of "
        "this software, even if advised of the possibility of such damage."),
    "CC-BY-SA": (
        "If you remix, transform, or build upon the material, you must distribute your contributions under the same "
        "license as the original.",),
    "CC-BY-NC": ("You may not use the material for commercial purposes.",),
    "CC0": (
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his "
        "or her rights to the work worldwide under copyright law,",
        "You can copy, modify, distribute and perform the work, even for commercial purposes, all without asking permission."),
    "proprietary": (
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means, without "
        "the prior written permission of the publisher.",),
}
# What notices say before the name.
OPENINGS = ("Licensed under the {}.", "This work is licensed under the {}.", "Released under the {}.",
            "Licensed under {}.", "Distributed under the terms of the {}.", "Copyright (c) 2020 the authors. {}.",
            "This software is available under the {}. See the file LICENSE.", "SPDX-License-Identifier: {}",
            "Permission is granted under the {}.", "License: {}")
# Sentences that speak of licences without granting one.
OTHER = ("A driving licence is required for this job.", "The licence fee rose again last year.",
         "Copyright law differs between countries.", "The public domain has no such limits.",
         "He lost his license to practise medicine.", "The film was released under another title.",
         "Leaflets were distributed under every door.", "Ask before you copy; permission is not automatic.")
# The share of the words of a name or clause that a paragraph must have.
ENOUGH = 0.75


def _split(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


TEMPLATES = {family: [_split(t) for t in (*names, *CLAUSES.get(family, ()))] for family, names in NAMES.items()}


def _signs() -> tuple[str, ...]:
    """Words, or parts of words, that speak of licences; every name has one."""
    signs = ["licens", "licenc", "copyright", "released under", "distributed under", "permission is", "rights reserved",
             "creative commons", "cc by", "cc0", "cc-by", "public domain"]
    for name in (n.lower() for names in NAMES.values() for n in names):
        if not any(sign in name for sign in signs):
            signs.append(max(_split(name), key=len))
    return tuple(signs)


def _clause_words() -> tuple[str, ...]:
    """Words of which every text with enough of a clause has at least one.

    Such a text may lack a quarter of the clause's words, so one word more than that is listed.
    """
    listed: set[str] = set()
    for clause in (set(_split(c)) for clauses in CLAUSES.values() for c in clauses):
        spare = int(len(clause) * (1 - ENOUGH)) + 1 - len(clause & listed)
        listed |= set(sorted(clause - listed, key=lambda w: (-len(w), w))[:max(0, spare)])
    return tuple(sorted(listed))


def _joints() -> list[str]:
    """Neighbouring words of names and clauses, except where a whole name starts."""
    every = [t for templates in TEMPLATES.values() for t in templates]
    return sorted({f"{t[i - 1]} {t[i]}" for t in every for i in range(1, len(t)) if t[i:] not in every})


SIGNS, JOINTS = _signs(), _joints()
# Texts with none of these have no paragraph to classify.  The words of a sign may be any space apart,
# so its longest word is looked for; "cc by" has only short ones and takes a pattern.
SHORT_SIGN = r"cc[^\p{L}\p{N}]+by"
TEXT_WORDS = tuple(dict.fromkeys([max(s.split(), key=len) for s in SIGNS if s != "cc by"] + list(_clause_words())))


def _has(text: Column, parts: tuple[str, ...]) -> Column:
    return reduce(or_, (text.contains(part) for part in parts))


def _may_speak(text: Column) -> Column:
    """Whether a text has any of ``TEXT_WORDS``; it is lower-cased once for all of them."""
    return F.exists(F.array(F.lower(text)), lambda t: _has(t, TEXT_WORDS) | (t.contains("cc") & t.rlike(SHORT_SIGN)))


def _runs_on(line: Column, following: Column) -> Column:
    """Whether a name or clause goes on from the end of one line to the start of the next."""
    last = F.regexp_extract(F.substring(line, -60, 60), r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1)
    first = F.regexp_extract(F.substring(following, 1, 60), r"^[^\p{L}\p{N}]*([\p{L}\p{N}]+)", 1)
    return F.lower(F.concat(last, F.lit(" "), first)).isin(JOINTS)


def notice_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, number, paragraph)``: the paragraphs that speak of licences or have the words of a clause.

    ``number`` is that of the paragraph's first line, from 0 in its text.
    """
    # Most texts have no sign at all and need not be split.
    lines = (docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
             .where(_may_speak(F.col("text"))).select("id", F.split("text", "\n").alias("lines")))
    starts = lines.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | ~_runs_on(
        F.get("lines", i - 1), F.get("lines", i))))
    found = starts.select("id", F.inline(F.transform("starts", lambda start, i: F.struct(start.alias("number"), F.array_join(
        F.slice("lines", start + 1, F.coalesce(F.get("starts", i + 1), F.size("lines")) - start), "\n").alias("paragraph")))))
    words = _words(F.col("paragraph"))
    clauses = [set(_split(c)) for clauses in CLAUSES.values() for c in clauses]
    return found.where(_has(F.array_join(words, " "), SIGNS) | reduce(or_, (
        F.size(F.array_intersect(F.lit(sorted(c)), words)) >= ENOUGH * len(c) for c in clauses)))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _quotes_clause(words: Column) -> Column:
    """Whether most of the words stand in one clause, as in a line of a wrapped licence text."""
    clauses = (_split(c) for clauses in CLAUSES.values() for c in clauses)
    return reduce(or_, (F.size(F.array_intersect(words, F.lit(sorted(set(c))))) >= ENOUGH * F.size(F.array_distinct(words)) for c in clauses))


@dataclass
class LicenseModel:
    """The classifier's stages and the probability that a prediction must reach."""

    stages: PipelineModel
    families: list[str]
    threshold: float = 0.0

    def classify(self, found: DataFrame) -> DataFrame:
        """``found`` with ``license``, ``probability`` and ``similarity`` of each ``paragraph``.

        ``similarity`` is the share of words of the family's closest name or clause that
        the paragraph has; a prediction stands if that is at least three quarters.
        ``probability`` is that of the likeliest family, also where the licence stays unknown.
        """
        chances = F.slice(vector_to_array("probability"), 1, len(NAMES))
        scored = (self.stages.transform(found.withColumn("words", _words(F.col("paragraph"))))
                  .withColumn("chances", chances).withColumn("probability", F.array_max("chances"))
                  .withColumn("family", F.element_at(F.lit(self.families), F.array_position("chances", F.col("probability")).cast("int"))))
        templates = F.create_map(*(x for family, texts in TEMPLATES.items() for x in (
            F.lit(family), F.array(*map(F.lit, texts)))))
        shares = F.transform(templates[F.col("family")], lambda t: F.size(F.array_intersect(t, "words")) / F.size(F.array_distinct(t)))
        scored = scored.withColumn("similarity", F.coalesce(F.array_max(shares), F.lit(0.0)))
        stands = (F.col("probability") >= self.threshold) & (F.col("similarity") >= ENOUGH)
        return scored.select(*found.columns, F.when(stands, F.col("family")).otherwise(UNKNOWN).alias("license"),
                             "probability", "similarity")


def _with_name(line: Column) -> Column:
    """An ordinary line with a licence name put into its middle, and the family of that name."""
    names = F.lit([name for names in NAMES.values() for name in names])
    families = F.lit([family for family, names in NAMES.items() for _ in names])
    chosen = F.pmod(F.xxhash64(F.lit(1), line), F.size(names)).cast("int")
    words = F.split(line, " ")
    half = F.floor(F.size(words) / 2).cast("int")
    named = F.concat_ws(" ", F.slice(words, 1, half), F.get(names, chosen), F.slice(words, half + 1, F.size(words)))
    return F.struct(named.alias("paragraph"), F.get(families, chosen).alias("family"))


def train_license_model(docs: DataFrame, text_column: str = "text", sample: int = 2000,
                        paragraphs: DataFrame | None = None) -> LicenseModel:
    """Fit on known notices and at most ``sample`` ordinary lines of the corpus.

    The lines are chosen by a hash, so all documents take part and order does not matter.
    Each is learned twice: as it is, and with a licence name put into it, so that the
    words around a name do not decide.  ``paragraphs`` is what ``notice_paragraphs`` finds
    in ``docs``, if it is at hand.  The threshold is such that 99 of 100 paragraphs that speak of licences but name none
    stay unknown; those are all paragraphs of the corpus, and none is trained on.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    notices = [(opening.format(name), family) for (family, names), opening in product(NAMES.items(), OPENINGS) for name in names]
    notices += [(text, family) for family, clauses in CLAUSES.items() for text in (*clauses, " ".join(clauses)) for _ in range(5)]
    notices += [(text, UNKNOWN) for text in OTHER for _ in range(5)]
    families = [*NAMES, UNKNOWN]
    text, hashed = docs[text_column].cast("string"), F.xxhash64("paragraph")
    total = docs.agg(F.sum(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    lines = (docs.select(F.explode(F.split(text, "\n")).alias("paragraph"))
             .where((F.length("paragraph") > 20) & (F.pmod(hashed, F.lit(1 << 40)) < min(1.0, 2 * sample / total) * (1 << 40)))
             .distinct().orderBy(hashed, "paragraph").limit(sample).withColumn("family", F.lit(UNKNOWN)))
    lines = lines.where(~_has(F.lower("paragraph"), SIGNS) & ~_quotes_clause(_words(F.col("paragraph")))).checkpoint()
    named = lines.select(_with_name(F.col("paragraph")).alias("x")).select("x.*")
    rows = spark.createDataFrame(notices, "paragraph string, family string").unionByName(lines).unionByName(named)
    rows = rows.coalesce(1).select(_words(F.col("paragraph")).alias("words"), (
        F.array_position(F.lit(families), F.col("family")) - 1).cast("double").alias("label")).checkpoint()
    stages = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=1 << 12, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=40, family="multinomial"),
    ]).fit(rows)
    model = LicenseModel(stages, families)
    words = F.col("words")
    named = reduce(or_, (F.size(F.array_intersect(F.lit(sorted(set(t))), words)) >= ENOUGH * len(set(t))
                         for templates in TEMPLATES.values() for t in templates))
    if paragraphs is None:
        paragraphs = notice_paragraphs(docs.withColumn("_id", F.lit(0)), "_id", text_column)
    spoken = paragraphs.select(_words(F.col("paragraph")).alias("words"))
    other = model.stages.transform(spoken.where(~named & ~_quotes_clause(words)))
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(NAMES)))
    reached = other.agg(F.percentile_approx(known, 0.99)).first()[0]
    model.threshold = max(0.5, reached or 0.0)
    return model


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(id, number, paragraph, license, probability, similarity)`` for each paragraph that may be a notice.

    ``license`` is ``unknown`` where no family is likely enough or its words are missing.
    ``number`` is that of the paragraph's first line.  Texts without such paragraphs, null and empty ones among them, give no rows.  Repeated
    rows are scanned once each, an empty table gives no rows, and columns other than the
    id and the text are not read.
    """
    found = stored(notice_paragraphs(docs, id_column, text_column), "notice-paragraphs")
    model = model or train_license_model(docs, text_column, paragraphs=found)
    return model.classify(found).withColumnRenamed("id", id_column)
