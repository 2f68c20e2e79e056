"""Licence notices in documents, by a trained paragraph classifier.

A paragraph is a run of neighbouring lines, as notices are often wrapped.  Every paragraph with a licence
word is judged by a multinomial logistic regression over hashed words and word pairs, which names its
licence family, or none.  It is trained on notices in many variants with words left out, against sentences that
speak of licences without granting any, and paragraphs of the corpus.  A family counts only above the
probability that held-out sentences stay under, and only if the paragraph is like one of the family's
notices.  Everything runs as DataFrame expressions and Spark ML on the JVM.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = (
    "This work is licensed under the GNU {} General Public License, version 3.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "You should have received a copy of the GNU {} General Public License along with this program.",
)
_CREATIVE_COMMONS = (
    "This work is licensed under a Creative Commons {} 4.0 International License.",
    "Text is available under the Creative Commons {} License.",
)
#: Longer notices by which texts are put under each licence family.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "gpl": tuple(x.replace("{} ", "") for x in _GNU),
    "lgpl": tuple(x.format("Lesser") for x in _GNU),
    "agpl": tuple(x.format("Affero") for x in _GNU),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "cc0": (
        "This work has been dedicated to the public domain under the Creative Commons Zero license.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
    "cc-by": tuple(x.format("Attribution") for x in _CREATIVE_COMMONS),
    "cc-by-nc": tuple(x.format("Attribution-NonCommercial") for x in _CREATIVE_COMMONS),
    "cc-by-sa": tuple(x.format("Attribution-ShareAlike") for x in _CREATIVE_COMMONS),
    "cc-by-nd": tuple(x.format("Attribution-NoDerivatives") for x in _CREATIVE_COMMONS),
    "cc-by-nc-sa": tuple(x.format("Attribution-NonCommercial-ShareAlike") for x in _CREATIVE_COMMONS),
    "cc-by-nc-nd": tuple(x.format("Attribution-NonCommercial-NoDerivatives") for x in _CREATIVE_COMMONS),
}
#: Short names of the licences, which the forms below turn into notices.
NAMES = {
    "mit": ("MIT",), "isc": ("ISC",), "apache-2.0": ("Apache 2.0", "Apache-2.0"), "gpl": ("GPL v3", "GPL-3.0", "GPLv2"), "lgpl": ("LGPL v3", "LGPL-2.1"),
    "agpl": ("AGPL v3", "AGPL-3.0"), "bsd": ("BSD 3-Clause", "BSD-2-Clause"), "mpl-2.0": ("MPL 2.0",), "cc0": ("CC0 1.0",), "cc-by": ("CC BY 4.0",),
    "cc-by-nc": ("CC BY-NC 4.0",), "cc-by-sa": ("CC BY-SA 4.0",), "cc-by-nd": ("CC BY-ND 4.0",), "cc-by-nc-sa": ("CC BY-NC-SA 4.0",), "cc-by-nc-nd": ("CC BY-NC-ND 4.0",),
}
GRANTS = ("Licensed under {}.", "Released under the {} License.", "This project is licensed under the terms of the {} license.")
#: These, and the titles of licence texts, count only where they stand alone, as prose may mention them.
LABELS = ("License: {}", "{} licensed", "{} License", "SPDX-License-Identifier: {}")
TITLES = {
    "mit": ("The MIT License (MIT)",), "isc": ("ISC License",), "apache-2.0": ("Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "gpl": ("GNU General Public License", "GNU General Public License Version 3, 29 June 2007", "GNU General Public License Version 2, June 1991"),
    "lgpl": ("GNU Lesser General Public License Version 3, 29 June 2007",), "agpl": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "bsd": ("BSD 3-Clause License", "BSD 2-Clause License", "The BSD License"), "mpl-2.0": ("Mozilla Public License Version 2.0",),
    "cc0": ("CC0 1.0 Universal",), "cc-by": ("Creative Commons Attribution 4.0 International",), "cc-by-nc": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike 4.0 International",),
}
#: Sentences that name a licence without granting it; every fourth is kept for calibration.
MENTIONS = (
    "This project is not licensed under the terms of the {} license.", "Not licensed under {}.", "It is no longer released under the {} License.", "This work is not licensed under {}.",
    "The code was never released under {}.", "Unlike {} our license forbids copies.", "Do not use code licensed under {}.", "This software cannot be licensed under {}.",
    "Is this program licensed under {}?", "We compare {} with other licenses.", "They refused to license it under the {} license.", "The program isn't released under the {} License.",
    "The {} license does not apply to this work.", "License: not {}", "Is it released under the {} License?", "Nothing here is licensed under {}.",
    "If it were licensed under {} we could use it.", "{} licensed code is not allowed", "This project was formerly licensed under the terms of the {} license.", "Never licensed under {}.",
    "None of this is licensed under {}.", "The code is not released under the {} License.", "No file here is under {}.", "These files don't fall under the {} License.",
    "This text cannot be released under the {} License.", "Neither part is licensed under {}.", "This library was not licensed under the {} license.", "Not a {} License",
)
#: Words that deny what follows, as they are after cleaning; the classifier takes all of them for one.
#: Licences themselves say what one may not do.
DENIALS = "(?<!may )not|never|nothing|none|no|nor|neither|cannot|refused?|forbids?|unlike|(?:isn|aren|wasn|weren|don|doesn|didn|can|couldn|won|hasn|haven) t"
#: Sentences with the words of licences that grant none.
OTHER_SENTENCES = (
    "All rights reserved.", "Please read the terms and conditions before use.", "You need a driving license and a passport.",
    "The software is distributed by our partners in many versions.", "Version 2.0 is under development.", "The general public is welcome.",
    "This work was published under difficult conditions.", "The license of the pub was renewed by the city.", "Copyright notice",
    "Free of charge for any person under twelve.", "The foundation released its report.", "See the license for details.",
    "A fishing license is required by law.", "Permission to land was granted to the pilot.", "The license expired in June.",
    "Permission is hereby refused to any person.", "License plate", "Redistribution of income is subject to debate.",
)
#: A paragraph without any of these grants no licence; "licen" also opens the word in other languages.
CUES = ("licen", "permission", "redistribut", "warranties", "creative commons", "public domain", "waived all", "gpl", "cc by", "cc-by", "cc0", "general public")
FAMILIES = (None, *NOTICES)
VARIANTS = 20


def notices_of(family: str) -> list[tuple[str, bool]]:
    """The family's notices, and whether each counts only where it stands alone."""
    granted = [form.format(name) for name in NAMES[family] for form in GRANTS]
    alone = [form.format(name) for name in NAMES[family] for form in LABELS]
    return [(x, False) for x in (*NOTICES[family], *granted)] + [(x, True) for x in (*TITLES.get(family, ()), *alone)]


LONGEST = max(len(re.findall("[A-Za-z0-9]+", text)) for family in NOTICES for text, _ in notices_of(family))


def _has_cue(text: Column) -> Column:
    lower = F.lower(text)
    found = F.contains(lower, F.lit(CUES[0]))
    for cue in CUES[1:]:
        found = found | F.contains(lower, F.lit(cue))
    return found


def _terms(text: Column) -> Column:
    """Words and word pairs of a paragraph; a denial has no pairs, so the model learns what it means anywhere."""
    pair = lambda a, b: F.when((a == "denied") | (b == "denied"), F.lit("denied")).otherwise(F.concat_ws(" ", a, b))
    words = F.split(F.regexp_replace(F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9\\x80-\\uFFFF]+", " ")), rf"\b(?:{DENIALS})\b", "denied"), " ")
    return F.transform(F.array(words), lambda x: F.concat(x, F.zip_with(x, F.slice(x, F.lit(2), F.size(x)), pair)))[0]


def _notices(spark: SparkSession) -> DataFrame:
    """label, line and alone of every notice."""
    rows = [F.struct(F.lit(number).alias("label"), F.lit(text).alias("line"), F.lit(alone).alias("alone"))
            for number, family in enumerate(FAMILIES) if family for text, alone in notices_of(family)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _sentences(spark: SparkSession) -> DataFrame:
    """line and held_out of the sentences that grant no licence."""
    listed = lambda texts: F.array(*map(F.lit, texts))
    names = [name for family in NAMES for name in (*NAMES[family][:1], *TITLES.get(family, ())[:1])]
    mentions = spark.range(1).select(F.posexplode(listed(MENTIONS)).alias("i", "form")).select("i", "form", F.explode(listed(names)).alias("name"))
    mentions = mentions.select("i", F.replace("form", F.lit("{}"), "name").alias("line"))
    return mentions.unionByName(spark.range(1).select(F.posexplode(listed(OTHER_SENTENCES)).alias("i", "line"))).select("line", (F.col("i") % 4 == 3).alias("held_out"))


def _runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Runs of lines with a cue: row (a number for the document), id, first, last and line (their text).

    Runs have fewer words than the longest notice, not counting their first and last line.
    """
    lines = F.filter(F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("place"), x.alias("line"))), lambda x: x["line"].rlike("[A-Za-z]"))
    lines = F.transform(lines, lambda x: F.struct(x["place"], x["line"], F.size(F.split(x["line"], "[^A-Za-z0-9]+")).alias("words"), _has_cue(x["line"]).alias("cue")))
    rows = docs.where(_has_cue(F.col(text_col))).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), lines.alias("lines"))

    def ends_from(i: Column) -> Column:
        def longer(total: Column, x: Column) -> Column:
            words = total["words"] + x["words"]
            return F.struct(words.alias("words"), (total["more"] + (words < LONGEST + 2 * (total["more"] + 1)).cast("int")).alias("more"))

        inner = F.aggregate(F.slice("lines", i + 2, LONGEST), F.struct(F.lit(0).alias("words"), F.lit(1).alias("more")), longer)["more"]
        return F.sequence(i, F.least(i + inner, F.size("lines") - 1))

    def runs_from(start: Column, i: Column) -> Column:
        part = lambda end: F.slice("lines", i + 1, end - i + 1)
        ends = F.filter(ends_from(i), lambda end: F.exists(part(end), lambda x: x["cue"]))
        text = lambda end: F.array_join(F.transform(part(end), lambda x: x["line"]), " ")
        return F.transform(ends, lambda end: F.struct(start["place"].alias("first"), F.get("lines", end)["place"].alias("last"), text(end).alias("line")))

    return rows.select("row", "id", F.explode(F.transform("lines", runs_from)).alias("runs")).select("row", "id", F.inline("runs"))


def _examples(docs: DataFrame, max_other: int, id_col: str, text_col: str) -> DataFrame:
    """label, line and held_out: notices and other sentences with words left out, and paragraphs of the corpus.

    Sentences that grant no licence are held out whole, with all their variants, so they are new to the model.
    """
    spark = docs.sparkSession
    sentences = _sentences(spark).select(F.lit(0).alias("label"), "*", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS // 4 - 1))).alias("variant"))
    notices = _notices(spark).select("label", "line", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"))
    varied = sentences.unionByName(notices.withColumn("held_out", F.col("variant") % 5 == 4))
    # Words that tell a grant from a refusal are never left out.
    kept = F.filter(F.split("line", " "), lambda word, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(word, i, "variant"), F.lit(10)) > 0)
                    | word.rlike(rf"(?i)^({DENIALS}|if|is|formerly|lesser|affero|zero|.*['-].*)$"))
    varied = varied.select("label", F.array_join(kept, " ").alias("line"), "held_out")
    drawn = docs.where(F.length(text_col) > 0).orderBy(F.xxhash64(text_col)).select(text_col).limit(max_other // 10)
    plain = drawn.select(F.explode(F.split(text_col, "\n")).alias("line")).where(F.col("line").rlike("[A-Za-z]") & ~_has_cue(F.col("line")))
    plain = plain.orderBy(F.xxhash64("line")).limit(max_other)
    return varied.unionByName(plain.select(F.lit(0).alias("label"), "line", (F.pmod(F.xxhash64("line"), F.lit(5)) == 4).alias("held_out")))


def _likeness() -> Column:
    """How much a run with ``terms`` shares with the most alike notice of its ``label``: struct of alike and shared."""
    def rated(notice: Column) -> Column:
        common = F.size(F.array_intersect(notice["terms"], "terms"))
        alike = common / (F.size(notice["terms"]) + F.size("terms") - common)
        return F.struct(alike.alias("alike"), F.when(notice["alone"], alike).otherwise(common / F.size(notice["terms"])).alias("shared"))

    return F.array_max(F.transform("notices", rated))


def find_licences(docs: DataFrame, max_other: int = 3_000, least_shared: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs that put a document under a licence: id, paragraph (from 0), family, probability, shared.

    A paragraph is a line or a run of neighbouring lines, with or without blank ones between, and is named by its first line.
    ``shared`` is the part of a notice's words and word pairs that the paragraph has, for a title the part of
    both.  Of overlapping paragraphs the one most like a notice stays.  The classifier is fitted on the notices and at most
    ``max_other`` lines of the corpus; every paragraph with a licence word is judged.  Null and empty texts have no
    paragraphs; repeated rows and null ids are judged like any other; other columns are ignored; an empty table gives no rows.
    """
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 13, binary=True)
    examples = _examples(docs, max_other, id_col, text_col).withColumn("terms", F.array_distinct(_terms(F.col("line"))))
    examples = hashing.transform(examples).coalesce(8).checkpoint()
    model = LogisticRegression(labelCol="label", regParam=3e-4, maxIter=40, family="multinomial").fit(examples.where(~F.col("held_out")))
    notices = _notices(docs.sparkSession).groupBy(F.col("label").alias("named")).agg(
        F.collect_list(F.struct("alone", F.array_distinct(_terms(F.col("line"))).alias("terms"))).alias("notices"))

    def identified(rows: DataFrame) -> DataFrame:
        """Rows that the model takes for a notice of a family (``named``) and that are like one."""
        chances = model.transform(rows).withColumn("named", F.col("prediction").cast("int")).where("named > 0")
        chances = chances.withColumn("probability", F.element_at(vector_to_array("probability"), F.col("named") + 1)).drop("rawPrediction", "features")
        return chances.join(F.broadcast(notices), "named").withColumn("like", _likeness()).where(F.col("like.shared") >= least_shared)  # one row for each family

    wrong = identified(examples.where(F.col("held_out") & (F.col("label") == 0)))
    least = max(0.5, wrong.agg(F.percentile("probability", 0.99)).first()[0] or 0.0)

    runs = _runs(docs, id_col, text_col).withColumn("terms", F.array_distinct(_terms(F.col("line"))))
    found = identified(hashing.transform(runs)).where(F.col("probability") >= least)
    place = F.struct((-F.col("like.alike")).alias("unlike"), "first", "last", "named", "probability", F.col("like.shared").alias("shared"))
    found = found.select("row", "id", place.alias("run")).checkpoint().groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_list("run")).alias("runs"))
    overlaps = lambda x, y: (x["first"] <= y["last"]) & (y["first"] <= x["last"])
    best = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, x: F.when(F.exists(kept, lambda y: overlaps(x, y)), kept).otherwise(F.concat(kept, F.array(x))))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("named") + 1)
    return found.select("id", F.inline(best)).select(F.col("id").alias(id_col), F.col("first").alias("paragraph"), family.alias("family"), "probability", "shared")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under which licences documents say they are, to keep texts out whose licence forbids their use."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
