"""Feature jobs over the loan history: fills, vocabularies, encodings, vectors.

Each ``*_job(spark, folder)`` reads the tables in ``folder`` and returns the
result as a DataFrame; the building blocks live in
:mod:`riskloom.operators.preprocessing` and :mod:`riskloom.operators.cleaning`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import workspace
from riskloom.operators import cleaning
from riskloom.operators import preprocessing as pp
from riskloom.operators.layout import spread
from riskloom.schema import DEFAULT_SPEC
from riskloom.sources.tables import read_loan_history

spec = DEFAULT_SPEC

FILL_VALUES_SCHEMA = "column string, mean double, fill double"
LAYOUT_SCHEMA = "slot int, column string, level string, lo double, hi double"


def numeric_fill_values(spark: SparkSession, history: DataFrame) -> DataFrame:
    means, fills = pp.fit_numeric_fills(history, spec)
    return spark.createDataFrame([(c, means[c], fills[c]) for c in spec.numerics], FILL_VALUES_SCHEMA)


def impute_numeric_means(history: DataFrame) -> DataFrame:
    _, fills = pp.fit_numeric_fills(history, spec)
    cols = []
    for c in spec.numerics:
        if c in spec.integer_numerics:
            cols.append(F.coalesce(F.col(c), F.lit(int(fills[c]))).cast("int").alias(c))
        else:
            cols.append(F.when(pp.is_missing(c, spec), F.lit(fills[c])).otherwise(F.col(c)).alias(c))
    return history.select("seq", *cols)


def category_vocabularies(history: DataFrame) -> DataFrame:
    counts = pp.category_counts(history, spec).where(F.col("column") != spec.target)
    return pp.rank_levels(counts).select("column", "level", F.col("count").cast("bigint"), "level_index")


def fitted(history: DataFrame) -> tuple[PipelineModel, pp.PreprocessingState, DataFrame]:
    model, state = pp.fit_preprocessing_model(history, spec)
    return model, state, model.transform(spread(history))


def index_categories(history: DataFrame) -> DataFrame:
    _, _, out = fitted(history)
    out = out.select("seq", *[F.col(pp.working_name(c, "index")).alias(f"{c}_index") for c in spec.categoricals])
    # The indexer describes its levels in the columns' metadata, padded with nulls, which no table can be written with.
    for c in spec.categoricals:
        out = out.withMetadata(f"{c}_index", {})
    return out


def one_hot_encode(history: DataFrame) -> DataFrame:
    _, state, out = fitted(history)
    items = []
    for c in spec.categoricals:
        width = len(state.vocabularies[c]) - 1
        idx = F.col(pp.working_name(c, "index"))
        items.append(F.struct(F.lit(c).alias("column"), F.lit(width).alias("width"),
                              F.when(idx < width, idx.cast("int")).alias("hot")))
    return out.select("seq", F.inline(F.array(*items)))


def assemble_features(history: DataFrame) -> DataFrame:
    _, _, out = fitted(history)
    return pp.slot_rows(out, ["seq"]).select("seq", "slot", F.col("feature").alias("value"))


def index_label(history: DataFrame) -> DataFrame:
    _, _, out = fitted(history)
    return out.select("seq", F.col(pp.LABEL_TEXT).cast("int").alias("Default"), F.col(pp.LABEL).alias("label"))


def feature_layout(spark: SparkSession, history: DataFrame) -> DataFrame:
    state = pp.fit_preprocessing(history, spec)
    return spark.createDataFrame(pp.layout_rows(state), LAYOUT_SCHEMA)


def scale_min_max(history: DataFrame) -> DataFrame:
    _, _, out = fitted(history)
    return pp.slot_rows(out, ["seq"]).select("seq", "slot", "scaled")


def preprocess_features(history: DataFrame) -> DataFrame:
    _, _, out = fitted(history)
    return pp.slot_rows(out, ["seq"])


def reload_preprocessing(model: PipelineModel, path: str) -> PipelineModel:
    """Save with overwrite and load back; nothing is refitted on load."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def persist_reload_preprocessor(spark: SparkSession, history: DataFrame) -> DataFrame:
    model, _ = pp.fit_preprocessing_model(history, spec)
    loaded = reload_preprocessing(model, workspace.fresh_folder(spark, "preprocessing"))
    return pp.slot_rows(loaded.transform(history), ["seq"])


def write_feature_csv(transformed: DataFrame, state: pp.PreprocessingState, path: str, keys: list[str]) -> None:
    """Write a headered CSV folder: keys, label, one column per feature slot,
    then one per scaled slot. Refuses to write into an existing folder."""
    cols = [*keys, pp.LABEL]
    cols += [f"feature_{s.slot}" for s in state.slots] + [f"scaled_{s.slot}" for s in state.slots]
    transformed.select(*cols).write.mode("errorifexists").option("header", True).csv(path)


def read_feature_csv(spark: SparkSession, path: str, width: int, key_schema: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read a feature CSV folder back as one row per record and slot."""
    fields = [T.StructField(n, t) for n, t in key_schema] + [T.StructField("label", T.DoubleType())]
    fields += [T.StructField(f"feature_{i}", T.DoubleType()) for i in range(width)]
    fields += [T.StructField(f"scaled_{i}", T.DoubleType()) for i in range(width)]
    df = spark.read.schema(T.StructType(fields)).option("header", True).option("enforceSchema", False).csv(path)
    keys = [n for n, _ in key_schema]
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"feature_{i}").alias("feature"),
                               F.col(f"scaled_{i}").alias("scaled")) for i in range(width)])
    return df.select(*keys, "label", F.inline(pairs)).select(*keys, "slot", "feature", "scaled", "label")


def write_features_csv(spark: SparkSession, history: DataFrame) -> DataFrame:
    model, state, out = fitted(history)
    path = workspace.fresh_folder(spark, "features-csv")
    write_feature_csv(out, state, path, ["seq"])
    return read_feature_csv(spark, path, state.width, [("seq", T.LongType())])


# --------------------------------------------------------------- cleaning jobs


def fill_unknown_categories(history: DataFrame) -> DataFrame:
    return cleaning.fill_unknown_categories(history, spec).select("seq", *spec.categoricals)


def fill_missing_label(history: DataFrame) -> DataFrame:
    return cleaning.fill_missing_label(history, spec).select("seq", spec.target)


def select_model_columns(history: DataFrame) -> DataFrame:
    return cleaning.select_model_columns(history, spec, keep=("seq",))


# --------------------------------------------------------------- (spark, folder)


def numeric_fill_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_fill_values(spark, read_loan_history(spark, folder))


def impute_numeric_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute_numeric_means(read_loan_history(spark, folder))


def category_vocabularies_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_vocabularies(read_loan_history(spark, folder))


def index_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return index_categories(read_loan_history(spark, folder))


def one_hot_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    return one_hot_encode(read_loan_history(spark, folder))


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_features(read_loan_history(spark, folder))


def index_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return index_label(read_loan_history(spark, folder))


def feature_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_layout(spark, read_loan_history(spark, folder))


def scale_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return scale_min_max(read_loan_history(spark, folder))


def preprocess_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return preprocess_features(read_loan_history(spark, folder))


def persist_reload_preprocessor_job(spark: SparkSession, folder: str) -> DataFrame:
    return persist_reload_preprocessor(spark, read_loan_history(spark, folder))


def write_features_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_features_csv(spark, read_loan_history(spark, folder))


def fill_unknown_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_unknown_categories(read_loan_history(spark, folder))


def fill_missing_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing_label(read_loan_history(spark, folder))


def select_model_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_model_columns(read_loan_history(spark, folder))


# --------------------------------------------------------------- reference SQL
#
# Plain SQL over the table ``loan_history`` that states what the feature jobs
# return; the tests run it in DuckDB and compare. Double quotes quote names.


def _and(conds: list[str]) -> str:
    return " AND ".join(conds) if conds else "TRUE"


_REQ = list(spec.required_categoricals)
_OPT = list(spec.optional_categoricals)
_CATS = _REQ + _OPT
_ALL_REQ = _and([f'"{c}" IS NOT NULL' for c in _REQ])

_FILLS_CTE = "fills AS (SELECT " + ", ".join(
    (f'trunc(avg("{c}")) AS "{c}"' if c in spec.integer_numerics
     else f'avg("{c}") FILTER (WHERE NOT isnan("{c}")) AS "{c}"')
    for c in spec.numerics) + " FROM loan_history)"

_VOCAB_ITEMS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", " + (f'"{c}"' if c in _REQ else f"coalesce(\"{c}\", 'Unknown')")
    + f' AS level FROM loan_history WHERE '
    + (_and([f'"{r}" IS NOT NULL' for r in _REQ[:i]]) if c in _REQ else _ALL_REQ)
    for i, c in enumerate(_CATS))

_VOCAB_CTE = (
    f"items AS ({_VOCAB_ITEMS}), "
    "counts AS (SELECT \"column\", level, count(*) AS count FROM items WHERE level IS NOT NULL GROUP BY 1, 2), "
    "vocab AS (SELECT \"column\", level, count, CAST(row_number() OVER (PARTITION BY \"column\" "
    "ORDER BY count DESC, level) - 1 AS INTEGER) AS level_index FROM counts)"
)

CATEGORY_VOCABULARIES_SQL = f"WITH {_VOCAB_CTE} SELECT \"column\", level, CAST(count AS BIGINT) AS count, level_index FROM vocab"

NUMERIC_FILL_VALUES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg(\"{c}\") FILTER (WHERE NOT isnan(CAST(\"{c}\" AS DOUBLE))) AS mean, "
    + (f'CAST(trunc(avg("{c}")) AS DOUBLE)' if c in spec.integer_numerics
       else f'avg("{c}") FILTER (WHERE NOT isnan("{c}"))')
    + " AS fill FROM loan_history" for c in spec.numerics) + ")"


def _imputed(c: str) -> str:
    if c in spec.integer_numerics:
        return f'CAST(coalesce(h."{c}", CAST(f."{c}" AS INTEGER)) AS INTEGER)'
    return f'CASE WHEN h."{c}" IS NULL OR isnan(h."{c}") THEN f."{c}" ELSE h."{c}" END'


IMPUTE_NUMERIC_MEANS_SQL = (
    f"WITH {_FILLS_CTE} SELECT h.seq, " + ", ".join(f'{_imputed(c)} AS "{c}"' for c in spec.numerics)
    + " FROM loan_history h, fills f"
)

_BLOCK_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_CATS))
_NUM_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(spec.numerics))

# Surviving rows after fills and imputation, one row each, plus the slot layout
# and per-row slot values; the building blocks of every vector-level query.
_VECTOR_CTES = (
    f"{_FILLS_CTE}, {_VOCAB_CTE}, "
    "surv AS (SELECT h.seq, " + ", ".join(f'h."{c}"' for c in _REQ) + ", "
    + ", ".join(f"coalesce(h.\"{c}\", 'Unknown') AS \"{c}\"" for c in _OPT) + ", "
    + ", ".join(f'CAST({_imputed(c)} AS DOUBLE) AS "{c}"' for c in spec.numerics)
    + ', CAST(coalesce(h."Default", -1) AS INTEGER) AS "Default" '
    "FROM loan_history h, fills f WHERE " + _and([f'h."{c}" IS NOT NULL' for c in _REQ]) + "), "
    "label_vocab AS (SELECT \"Default\", CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(\"Default\" AS VARCHAR)) - 1 AS DOUBLE) AS label "
    "FROM surv GROUP BY 1), "
    f"widths AS (SELECT \"column\", count(*) - 1 AS width, CASE \"column\" {_BLOCK_ORDER} END AS block FROM vocab GROUP BY 1), "
    "offsets AS (SELECT \"column\", width, CAST(coalesce(sum(width) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS first_slot FROM widths), "
    "cat_slots AS (SELECT v.\"column\", v.level, v.level_index, o.width, o.first_slot + v.level_index AS slot "
    "FROM vocab v JOIN offsets o USING (\"column\") WHERE v.level_index < o.width), "
    "total_width AS (SELECT CAST(sum(width) AS INTEGER) AS n FROM widths), "
    f"num_slots AS (SELECT c AS \"column\", (SELECT n FROM total_width) + CASE c {_NUM_ORDER} END AS slot "
    "FROM (VALUES " + ", ".join(f"('{c}')" for c in spec.numerics) + ") t(c)), "
    "cat_long AS (UNPIVOT (SELECT seq, " + ", ".join(f'"{c}"' for c in _CATS) + " FROM surv) "
    "ON " + ", ".join(f'"{c}"' for c in _CATS) + " INTO NAME \"column\" VALUE val), "
    "num_long AS (UNPIVOT (SELECT seq, " + ", ".join(f'"{c}"' for c in spec.numerics) + " FROM surv) "
    "ON " + ", ".join(f'"{c}"' for c in spec.numerics) + " INTO NAME \"column\" VALUE val), "
    "slot_values AS ("
    "SELECT l.seq, s.slot, CASE WHEN l.val = s.level THEN 1.0 ELSE 0.0 END AS feature "
    "FROM cat_long l JOIN cat_slots s ON l.\"column\" = s.\"column\" "
    "UNION ALL SELECT l.seq, s.slot, l.val AS feature FROM num_long l JOIN num_slots s ON l.\"column\" = s.\"column\"), "
    "bounds AS (SELECT slot, min(feature) AS lo, max(feature) AS hi FROM slot_values GROUP BY slot), "
    "scaled AS (SELECT v.seq, CAST(v.slot AS INTEGER) AS slot, v.feature, "
    "CASE WHEN b.hi = b.lo THEN 0.5 ELSE (v.feature - b.lo) / (b.hi - b.lo) END AS scaled "
    "FROM slot_values v JOIN bounds b USING (slot))"
)

INDEX_CATEGORIES_SQL = (
    f"WITH {_VECTOR_CTES} SELECT s.seq, " + ", ".join(
        f'(SELECT CAST(level_index AS DOUBLE) FROM vocab v WHERE v."column" = \'{c}\' AND v.level = s."{c}") AS "{c}_index"'
        for c in _CATS) + " FROM surv s"
)

ONE_HOT_ENCODE_SQL = (
    f"WITH {_VECTOR_CTES} SELECT l.seq, l.\"column\", CAST(o.width AS INTEGER) AS width, "
    "CASE WHEN v.level_index < o.width THEN v.level_index END AS hot "
    "FROM cat_long l JOIN vocab v ON v.\"column\" = l.\"column\" AND v.level = l.val JOIN offsets o ON o.\"column\" = l.\"column\""
)

ASSEMBLE_FEATURES_SQL = f"WITH {_VECTOR_CTES} SELECT seq, CAST(slot AS INTEGER) AS slot, feature AS value FROM slot_values"

INDEX_LABEL_SQL = f'WITH {_VECTOR_CTES} SELECT s.seq, s."Default", l.label FROM surv s JOIN label_vocab l USING ("Default")'

FEATURE_LAYOUT_SQL = (
    f"WITH {_VECTOR_CTES} SELECT CAST(s.slot AS INTEGER) AS slot, s.\"column\", s.level, b.lo, b.hi FROM "
    "(SELECT slot, \"column\", level FROM cat_slots UNION ALL SELECT slot, \"column\", NULL FROM num_slots) s "
    "JOIN bounds b USING (slot)"
)

SCALE_MIN_MAX_SQL = f"WITH {_VECTOR_CTES} SELECT seq, slot, scaled FROM scaled"

PREPROCESS_FEATURES_SQL = (
    f'WITH {_VECTOR_CTES} SELECT x.seq, x.slot, x.feature, x.scaled, l.label FROM scaled x '
    'JOIN surv s USING (seq) JOIN label_vocab l ON l."Default" = s."Default"'
)

FILL_UNKNOWN_CATEGORIES_SQL = (
    "SELECT seq, " + ", ".join(f'"{c}"' for c in _REQ) + ", "
    + ", ".join(f"coalesce(\"{c}\", 'Unknown') AS \"{c}\"" for c in _OPT) + " FROM loan_history"
)

FILL_MISSING_LABEL_SQL = 'SELECT seq, CAST(coalesce("Default", -1) AS INTEGER) AS "Default" FROM loan_history'

SELECT_MODEL_COLUMNS_SQL = "SELECT seq, " + ", ".join(f'"{c}"' for c in spec.model_fields) + " FROM loan_history"
