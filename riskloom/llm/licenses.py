"""License phrases and notices in documents, found by diagonal voting.

Every run of words of a text is looked up among the runs of the templates. A
match votes for its diagonal: the word at which the template would begin. All
votes of an undisturbed copy fall on one diagonal; an added or a missing word
moves the rest to a neighbouring one, so neighbours are merged. A merged
diagonal counts by the share of the template's words that it confirms.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Templates of fewer words must occur in full; they are looked up by runs of two words, others by runs of four.
LONG = 8
LEAST_SHARE = 0.8
SLACK = 3
#: The lookup table is broadcast; more template words than this are refused.
MOST_WORDS = 200_000


class Template(NamedTuple):
    label: str
    text: str


PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
#: Opening sentences of common licenses, and the short names of others.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files"),
    Template("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                       "distributed on an \"AS IS\" BASIS"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                    "the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                    "granted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by", "cc by"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by", "creative commons attribution"),
    Template("all-rights-reserved", "all rights reserved"),
)


def split_words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, NOT_WORDS), lambda w: w != "")


def _with_runs(df: DataFrame) -> DataFrame:
    """Add ``twos`` and ``fours``: the hash of the run of words that begins at each word of ``w``."""
    beside = lambda array, by: F.zip_with(array, F.slice(array, by + 1, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return df.withColumn("twos", beside(F.col("w"), 1)).withColumn("fours", beside(F.col("twos"), 2))


def template_runs(spark: SparkSession, phrases: tuple[Template, ...], notices: tuple[Template, ...]) -> DataFrame:
    """(run, template, position, width, expected words) for all runs of all templates.

    One more row, with run 0 and no template, meets the mark at the head of every text.
    """
    rows = [(k, t.label, k < len(phrases), [w for w in re.split(NOT_WORDS, t.text.lower()) if w]) for k, t in enumerate((*phrases, *notices))]
    if (total := sum(len(r[3]) for r in rows)) > MOST_WORDS or any(len(r[3]) < 2 for r in rows):
        raise ValueError(f"templates need two words at least and {MOST_WORDS} in all at most, not {total}")
    known = _with_runs(spark.createDataFrame(rows, "number int, label string, base boolean, w array<string>"))
    long = F.size("w") >= LONG
    runs = known.select(F.struct("number", "label", "base", F.size("w").alias("size"), F.when(long, 4).otherwise(2).alias("width"),
                                 F.when(long, SLACK).otherwise(0).alias("slack")).alias("template"), "w",
                        F.posexplode(F.when(long, F.col("fours")).otherwise(F.col("twos"))).alias("position", "run"))
    runs = runs.where("position + template.width <= template.size").select(
        "run", "template", "position", F.slice("w", F.col("position") + 1, F.col("template.width")).alias("expected"))
    head = spark.range(1).select(F.lit(0).cast("bigint").alias("run"), F.lit(None).cast(runs.schema["template"].dataType).alias("template"),
                                 F.lit(0).alias("position"), F.array().cast("array<string>").alias("expected"))
    return runs.unionByName(head)


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per place where a text holds a template or a part of it: ``row``, id, ``n_words``, ``label``, ``base``
    (a phrase, not a notice), ``start`` (first word, from 0), ``share`` of the template's words found.

    Every text also has one row without a label, so that none is lost. ``row`` tells apart rows that share an id.
    """
    split = _with_runs(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), split_words(F.col(text_col)).alias("w")))
    # The runs of a text in one array: the mark, then a run of two words for each word, then a run of four.
    each = split.select("row", "id", "w", F.size("w").alias("n_words"),
                        F.posexplode(F.concat(F.array(F.lit(0).cast("bigint")), "twos", "fours")).alias("slot", "run"))
    at = F.when(F.col("slot") <= F.col("n_words"), F.col("slot") - 1).otherwise(F.col("slot") - F.col("n_words") - 1)
    found = each.join(F.broadcast(template_runs(docs.sparkSession, phrases, notices)), "run").withColumn("at", at)
    found = found.where(F.when(F.col("template").isNull(), F.col("slot") == 0).otherwise(
        (F.col("slot") > 0) & (F.slice("w", F.greatest("at", F.lit(0)) + 1, F.size("expected")) == F.col("expected"))))

    place = ["row", "id", "n_words", "template"]
    diagonals = found.groupBy(*place, (F.col("at") - F.col("position")).alias("diagonal")).agg(
        F.collect_set("position").alias("positions"), F.min("at").alias("start"))
    along = Window.partitionBy(*place).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("template.slack"), F.lit(False)).cast("int")
    merged = diagonals.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(along)).groupBy(*place, "passage").agg(
        F.flatten(F.collect_list("positions")).alias("positions"), F.min("start").alias("start"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "positions", lambda p: F.sequence(p, p + F.coalesce(F.col("template.width"), F.lit(1)) - 1)))))
    return merged.select("row", F.col("id").alias(id_col), "n_words", "template.label", "template.base", "start",
                         (covered / F.col("template.size")).alias("share"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per document: id, ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often and where phrases
    begin; ``base_labels`` of the phrases, ``labels`` of notices too (sorted, comma-joined, empty if none);
    ``score``, the largest share of any template that the text holds.

    A phrase counts only in full, a notice from four fifths of its words on. Null, empty and wordless texts have
    no words and no labels. Repeated rows and rows without an id give a row each. Other columns are not read.
    """
    spans = license_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", phrases, notices)
    whole = F.col("share") >= LEAST_SHARE
    base = F.col("base") & (F.col("share") == 1)
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row", "id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"), labels(base).alias("base_labels"),
        labels(F.when(F.col("base"), base).otherwise(whole)).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).select(
        F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"), "n_base", "first_word", "last_word", "base_labels",
        "labels", "score")


def document_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
