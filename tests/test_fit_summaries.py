"""Merged summaries give the same preprocessing as one fit over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.operators import fit_summaries, preprocessing
from riskloom.sources.tables import read_loan_history


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_any_division_equals_one_fit(spark, odd, parts):
    history = read_loan_history(spark, odd)
    table = workspace.fresh_folder(spark, "t")
    tagged = history.withColumn("source", F.concat(F.lit("s"), F.pmod(F.xxhash64("seq"), F.lit(parts))))
    for turn in range(2):  # in two appends
        fit_summaries.add_sources(tagged.where(F.pmod(F.xxhash64("source"), F.lit(2)) == turn), table)
    assert fit_summaries.merged_state(spark, table) == preprocessing.fit_preprocessing(history)


def test_a_source_counts_once(spark, odd):
    history = read_loan_history(spark, odd).withColumn("source", F.lit("a"))
    table = workspace.fresh_folder(spark, "t")
    fit_summaries.add_sources(history, table)
    once = fit_summaries.merged_state(spark, table)
    fit_summaries.add_sources(history.withColumn("Age", F.lit(99)), table)
    fit_summaries.add_sources(history.limit(0), table)
    assert fit_summaries.merged_state(spark, table) == once
