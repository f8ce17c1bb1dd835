"""How well predictions meet observed outcomes, per group of applicants."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.schema import CATEGORICALS


def errors_by_segment(log: DataFrame, columns: tuple[str, ...] = CATEGORICALS) -> DataFrame:
    """Missed defaults and false alarms per level of each column and per pair of levels of two columns.

    Only rows whose ``Default`` and ``prediction`` are both 0 or 1 count. Levels
    are compared exactly as stored, and null is a level. Rows are first counted
    per combination of all levels, so the many segments are added up from these
    counts and not from the rows.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    missed, alarm = F.col("Default") == 1, F.col("prediction") == 1
    counts = log.where(F.col("Default").isin(0, 1) & F.col("prediction").isin(0, 1)).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("n"), count(missed).alias("n_defaults"), count(missed & alarm).alias("n_caught"),
        count(~missed & alarm).alias("n_alarms"))
    nothing = F.lit(None).cast("string")
    segment = lambda a, b=None: F.struct(F.lit(a).alias("column_1"), F.col(a).alias("level_1"), (F.lit(b) if b else nothing).alias("column_2"),
                                         (F.col(b) if b else nothing).alias("level_2"))
    segments = F.array(*map(segment, columns), *[segment(a, b) for a, b in combinations(columns, 2)])
    sums = counts.select(F.inline(segments), "n", "n_defaults", "n_caught", "n_alarms").groupBy("column_1", "level_1", "column_2", "level_2").agg(
        F.sum("n").alias("rows"), F.sum("n_defaults").alias("defaults"), F.sum("n_caught").alias("caught"), F.sum("n_alarms").alias("false_alarms"))
    return sums.withColumns({"recall": F.try_divide("caught", "defaults"),
                             "false_alarm_rate": F.try_divide(F.col("false_alarms"), F.col("rows") - F.col("defaults"))})
