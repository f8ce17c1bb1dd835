"""Cleaning operators applied before indexing.

Those on rows are narrow projections or filters: no shuffle, fully
code-generated. Matching unseen levels works on distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.schema import DEFAULT_SPEC, FeatureSpec


#: Share of a field's values that a level must hold to count as known.
KNOWN_SHARE = 0.01


def level_key(value: Column) -> Column:
    """What the spelling variants of a category have in common: case, white space, hyphens and apostrophes taken out."""
    return F.lower(F.regexp_replace(value, r"[\s\p{Z}\-'’]", ""))


def category_values(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(column, level, n): how many rows hold each non-null value of each categorical field."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in spec.categoricals])
    return df.select(F.inline(cells)).where("level IS NOT NULL").groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))


def fill_unknown_categories(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Nulls in the optional categoricals become ``Unknown``; other values stay exactly."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(spec.unknown_level)) for c in spec.optional_categoricals})


def fill_missing_label(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """A null target becomes the sentinel -1; other values stay."""
    return df.withColumn(spec.target, F.coalesce(F.col(spec.target), F.lit(spec.missing_label)).cast("int"))


def select_model_columns(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model's fields in model order (categoricals, numerics, target).

    ``keep`` names pass-through columns put first (such as a position key).
    Fails before any job runs when a model field is absent.
    """
    present = set(df.columns)
    missing = [c for c in spec.model_fields if c not in present]
    if missing:
        raise ValueError("input lacks required field(s): " + ", ".join(missing))
    return df.select(*keep, *spec.model_fields)


def drop_invalid_categories(df: DataFrame, levels: dict[str, list[str]], spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep rows whose categoricals (after the Unknown fill) are all known levels.

    ``levels`` are a fitted model's: as many as there are spellings, not rows.
    A filter needs no shuffle, however common a value is.
    """
    out = fill_unknown_categories(df, spec)
    for c in spec.categoricals:
        out = out.where(F.col(c).isin(levels.get(c, [])))
    return out


def match_unseen_levels(live: DataFrame, history: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The known level that each unknown category value of ``live`` most likely means.

    A level is known when it holds at least a hundredth of the field's values in
    ``history``, so a field has a hundred known levels at most. ``distance`` is
    the edit distance without case and outer white space; beyond a third of the
    longer text nothing matches.
    """
    seen = category_values(history, spec)
    totals = seen.groupBy("column").agg(F.sum("n").alias("total"))
    known = seen.join(totals, "column").where(F.col("n") >= KNOWN_SHARE * F.col("total")).select(
        "column", F.col("level").alias("known"), F.col("n").alias("held"))
    plain = lambda text: F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    unknown = category_values(live, spec).join(known.select("column", F.col("known").alias("level")), ["column", "level"], "left_anti")
    compared = unknown.join(F.broadcast(known), "column", "left").withColumn(
        "distance", F.levenshtein(plain(F.col("level")), plain(F.col("known"))))
    nearest = compared.groupBy("column", "level", F.col("n").alias("applications")).agg(
        F.min(F.struct("distance", (-F.col("held")).alias("rarity"), "known")).alias("best"))
    longest = F.greatest(F.length(plain(F.col("level"))), F.length(plain(F.col("best.known"))))
    close = F.col("best.distance") * 3 <= longest
    return nearest.select("column", "level", "applications", F.when(close, F.col("best.known")).alias("match"),
                          F.when(close, F.col("best.distance")).alias("distance"))


def unite_spellings(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Give every category value the commonest spelling of its level, ties going to the lowest; an empty level becomes null."""
    spelled = category_values(df, spec).withColumn("key", level_key(F.col("level"))).where("key != ''")
    chosen = spelled.groupBy("column", "key").agg(F.min_by("level", F.struct(-F.col("n"), "level")).alias("united"))
    # As many rows as there are spellings; written, so that the joins below know whether they are few.
    names = workspace.written(spelled.join(chosen, ["column", "key"]).select("column", "level", "united"), "spellings")
    order = df.columns
    for c in spec.categoricals:
        own = names.where(F.col("column") == c).select(F.col("level").alias(c), F.col("united").alias("__united"))
        df = df.join(own, c, "left").drop(c).withColumnRenamed("__united", c)
    return df.select(order)
