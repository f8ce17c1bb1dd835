"""Field profile of an application table, to validate an extract before training.

Per field: rows, nulls, NaN (double fields), blank text (empty or only white
space, no-break space included) and the exact number of distinct non-null
values. Counts are one global aggregate; distinct values are found by one
grouped pass over (field, value) pairs, deduplicated on the map side first, so
only the distinct values of each task reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import APPLICATION_FIELDS, APPLICATION_SCHEMA

_BLANK = r"^[\s\p{Z}]*$"


def profile_fields(df: DataFrame, fields: tuple[str, ...] = APPLICATION_FIELDS) -> DataFrame:
    types = {f.name: f.dataType for f in APPLICATION_SCHEMA.fields}
    counts = []
    for c in fields:
        x = F.col(c)
        nans = F.count(F.when(F.isnan(x), 1)) if isinstance(types[c], T.DoubleType) else F.lit(0).cast("bigint")
        blanks = (F.count(F.when(F.regexp_like(x, F.lit(_BLANK)), 1)) if isinstance(types[c], T.StringType)
                  else F.lit(0).cast("bigint"))
        counts.append(F.struct(F.lit(c).alias("column"), F.count(F.lit(1)).alias("rows"),
                               F.count(F.when(x.isNull(), 1)).alias("nulls"), nans.alias("nans"),
                               blanks.alias("blanks")))
    totals = df.agg(F.array(*counts).alias("t")).select(F.inline("t"))
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                          for c in fields])))
    distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                .groupBy("column").agg(F.count(F.lit(1)).alias("distinct")))
    return (totals.join(distinct, "column", "left")
            .select("column", "rows", "nulls", "nans", "blanks",
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct")))
