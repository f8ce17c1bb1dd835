"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one works on;
every result is written as Parquet in the shared folder and read back.

Stages drop documents by ``doc_id``, which must tell them apart: of rows that
share an id, all go with the first that is dropped. Rows without an id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import decontamination, exact_duplicates, language, near_duplicates, packing, tables

STAGES = [
    ("language", language.keep_known_languages),
    ("exact duplicates", exact_duplicates.keep_one_copy),
    ("near duplicates", near_duplicates.keep_one_of_each),
    ("benchmark leaks", decontamination.drop_contaminated),
    ("packing", packing.pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
