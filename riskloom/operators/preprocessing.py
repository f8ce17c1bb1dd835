"""Fit and apply the application preprocessing.

The preprocessing turns a raw application into a feature vector:

1. nulls in the optional categoricals become ``Unknown``; a null target becomes -1;
2. nulls (and NaN) in the numerics become the column mean, truncated toward zero
   for integer fields;
3. rows with a null required categorical are dropped;
4. each categorical is indexed by frequency (ties by level, code-point order)
   and one-hot encoded with its last level dropped;
5. the encoded blocks and the nine numerics are assembled into ``features``;
6. the target is indexed by frequency into ``label``;
7. every slot is min-max scaled into ``scaledFeatures``.

Fitting needs only two aggregation passes over the data, whatever the number of
fields: one global aggregate for the numeric statistics and one grouped count of
(field, level) pairs that follows the chained-indexer rule (each categorical
counts only the rows that survived the required categoricals before it).
Both aggregates are partial on the map side, so only a few hundred rows reach
the shuffle. The fitted state is then written into stock MLlib stages
(``SQLTransformer``, ``StringIndexerModel``, ``VectorAssembler``) inside one
``PipelineModel``, so it saves, loads and scores like any other Spark model and
works unchanged on streaming DataFrames.
"""

from __future__ import annotations

import decimal
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.schema import DEFAULT_SPEC, FeatureSpec

FEATURES = "features"
SCALED = "scaledFeatures"
LABEL = "label"
LABEL_TEXT = "label_text"
_EXACT_SUM_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class Slot:
    """One position of the assembled feature vector."""

    slot: int
    column: str
    level: str | None
    lo: float
    hi: float


@dataclass(frozen=True)
class PreprocessingState:
    """Everything the fit learns; enough to rebuild the stages."""

    spec: FeatureSpec
    means: dict[str, float]
    fills: dict[str, float]
    vocabularies: dict[str, list[tuple[str, int]]]
    label_levels: list[tuple[str, int]]
    surviving_rows: int
    slots: list[Slot]

    @property
    def width(self) -> int:
        return len(self.slots)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def survives(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """True when every required categorical is non-null."""
    cond = F.lit(True)
    for c in spec.required_categoricals:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_missing(name: str, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Null, or NaN for a double field."""
    c = F.col(name)
    if name in spec.integer_numerics:
        return c.isNull()
    return c.isNull() | F.isnan(c)


def filled_categorical(name: str, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    if name in spec.optional_categoricals:
        return F.coalesce(F.col(name), F.lit(spec.unknown_level))
    return F.col(name)


def label_text(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """The target as text after the missing-label fill; labels are ranked as text."""
    return F.coalesce(F.col(spec.target).cast("int"), F.lit(spec.missing_label)).cast("string")


# ---------------------------------------------------------------- statistics


def numeric_statistics(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, by: tuple[str, ...] = (), bounds: bool = True) -> DataFrame:
    """One row (for each group of ``by``): per numeric field the sum and count of
    present values over all rows, and min, max and a missing flag over surviving rows.
    Without ``bounds`` only sums and counts, which read the numeric fields alone."""
    surv = survives(spec)
    aggs = [F.count(F.when(surv, 1)).alias("surviving_rows")] if bounds else []
    for c in spec.numerics:
        present = ~is_missing(c, spec)
        x = F.col(c)
        if c in spec.integer_numerics:
            aggs.append(F.sum(F.when(present, x.cast("bigint"))).alias(f"{c}__sum"))
        else:
            # Decimal sums are exact, so the mean does not depend on the order
            # of summation (that is, on partitioning). Values a decimal cannot
            # hold fall back to the double sum.
            exact = F.when(present, x.try_cast(_EXACT_SUM_TYPE))
            aggs += [
                F.try_sum(exact).alias(f"{c}__exact"),
                F.count(exact).alias(f"{c}__n_exact"),
                F.sum(F.when(present, x.cast("double"))).alias(f"{c}__sum"),
            ]
        aggs.append(F.count(F.when(present, 1)).alias(f"{c}__n"))
        aggs += [] if not bounds else [
            F.min(F.when(surv & present, x.cast("double"))).alias(f"{c}__lo"),
            F.max(F.when(surv & present, x.cast("double"))).alias(f"{c}__hi"),
            F.max(F.when(surv & ~present, 1)).alias(f"{c}__gap"),
        ]
    return df.groupBy(*by).agg(*aggs)


def category_counts(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts per (column, level), within each group of ``by``, under the chained-indexer rule.

    ``count`` counts the rows the field's indexer sees: rows where every earlier
    required categorical is non-null. ``surviving`` counts rows where all
    required categoricals are non-null (the rows that reach the encoder). The
    target, as text after the -1 fill, is counted over surviving rows under the
    column name of the target.
    """
    surv = survives(spec)
    items = []
    seen = F.lit(True)
    for c in spec.categoricals:
        counted = seen if c in spec.required_categoricals else surv
        items.append(F.struct(F.lit(c).alias("column"), filled_categorical(c, spec).alias("level"),
                              counted.alias("counted"), surv.alias("surviving")))
        if c in spec.required_categoricals:
            seen = seen & F.col(c).isNotNull()
    items.append(F.struct(F.lit(spec.target).alias("column"), label_text(spec).alias("level"),
                          surv.alias("counted"), surv.alias("surviving")))
    return (
        df.select(*by, F.inline(F.array(*items)))
        .where(F.col("counted") & F.col("level").isNotNull())
        .groupBy(*by, "column", "level")
        .agg(F.count(F.lit(1)).alias("count"), F.count(F.when(F.col("surviving"), 1)).alias("surviving"))
    )


def rank_levels(counts: DataFrame) -> DataFrame:
    """Adds ``level_index``: 0-based rank by count descending, then level."""
    from pyspark.sql import Window

    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("level").asc())
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def _ordered(levels: list[tuple[str, int]]) -> list[tuple[str, int]]:
    return sorted(levels, key=lambda lc: (-lc[1], lc[0]))


def fills_from_statistics(stats: dict, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[dict[str, float], dict[str, float]]:
    """Means of present values and the fill values derived from them.

    Integer sums are exact, so their means are correctly rounded and do not
    depend on partitioning. A field without any present value fails the fit.
    """
    means, fills = {}, {}
    for c in spec.numerics:
        n = stats[f"{c}__n"]
        if not n:
            raise ValueError(f"numeric field {c} has no value to compute a fill from")
        if c in spec.integer_numerics:
            mean = int(stats[f"{c}__sum"]) / int(n)
        elif stats.get(f"{c}__exact") is not None and stats[f"{c}__n_exact"] == n:
            with decimal.localcontext() as ctx:
                ctx.prec = 60
                mean = float(decimal.Decimal(stats[f"{c}__exact"]) / n)
        else:
            mean = float(stats[f"{c}__sum"]) / n
        means[c] = mean
        fills[c] = float(math.trunc(mean)) if c in spec.integer_numerics else mean
    return means, fills


def fit_numeric_fills(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[dict[str, float], dict[str, float]]:
    """One aggregation pass: (means, fills) of the numeric fields over all rows."""
    return fills_from_statistics(numeric_statistics(df, spec, bounds=False).first().asDict(), spec)


def fit_preprocessing(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> PreprocessingState:
    """Learn fills, vocabularies, label levels and slot bounds from ``df``."""
    return state_from_statistics(numeric_statistics(df, spec).first().asDict(), category_counts(df, spec).collect(), spec)


def state_from_statistics(stats: dict, counts: list[Row], spec: FeatureSpec = DEFAULT_SPEC) -> PreprocessingState:
    """The fitted state that follows from the row of :func:`numeric_statistics` and the rows of :func:`category_counts`."""
    n_surv = int(stats["surviving_rows"])
    if n_surv == 0:
        raise ValueError("no row has all of " + ", ".join(spec.required_categoricals) + "; nothing to fit")
    means, fills = fills_from_statistics(stats, spec)

    by_column: dict[str, list[tuple[str, int]]] = {}
    surviving_by_level: dict[tuple[str, str], int] = {}
    for r in counts:
        by_column.setdefault(r["column"], []).append((r["level"], int(r["count"])))
        surviving_by_level[(r["column"], r["level"])] = int(r["surviving"])
    vocabularies = {c: _ordered(by_column.get(c, [])) for c in spec.categoricals}
    label_levels = _ordered(by_column.get(spec.target, []))

    slots: list[Slot] = []
    for c in spec.categoricals:
        levels = vocabularies[c]
        if len(levels) < 2:
            raise ValueError(f"categorical field {c} has {len(levels)} level(s); one-hot encoding needs at least two")
        for level, _ in levels[:-1]:
            seen = surviving_by_level.get((c, level), 0)
            slots.append(Slot(len(slots), c, level, 1.0 if seen == n_surv else 0.0, 1.0 if seen > 0 else 0.0))
    for c in spec.numerics:
        lo, hi = stats[f"{c}__lo"], stats[f"{c}__hi"]
        candidates = [v for v in (lo, hi) if v is not None]
        if stats[f"{c}__gap"]:
            candidates.append(fills[c])
        slots.append(Slot(len(slots), c, None, float(min(candidates)), float(max(candidates))))

    return PreprocessingState(spec, means, fills, vocabularies, label_levels, n_surv, slots)


# ---------------------------------------------------------------- stages


def working_name(column: str, role: str) -> str:
    return f"{column}_{role}"


def prepare_statement(state: PreprocessingState) -> str:
    """SQL for the fills and the imputation; raw columns are kept unchanged."""
    spec = state.spec
    parts = ["*"]
    for c in spec.optional_categoricals:
        parts.append(f"coalesce({_q(c)}, {_sql_string(spec.unknown_level)}) AS {_q(working_name(c, 'filled'))}")
    for c in spec.numerics:
        if c in spec.integer_numerics:
            expr = f"coalesce(CAST({_q(c)} AS INT), {int(state.fills[c])})"
        else:
            x = f"CAST({_q(c)} AS DOUBLE)"
            expr = f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {_sql_double(state.fills[c])} ELSE {x} END"
        parts.append(f"{expr} AS {_q(working_name(c, 'imputed'))}")
    parts.append(f"CAST(coalesce(CAST({_q(spec.target)} AS INT), {spec.missing_label}) AS STRING) AS {_q(LABEL_TEXT)}")
    return "SELECT " + ",\n  ".join(parts) + " FROM __THIS__"


def encode_statement(state: PreprocessingState) -> str:
    """SQL for the indicator slots, the numeric slots, the scaled slots and the label."""
    spec = state.spec
    parts = ["*"]
    for s in state.slots:
        if s.level is not None:
            index = [lv for lv, _ in state.vocabularies[s.column]].index(s.level)
            value = f"CAST({_q(working_name(s.column, 'index'))} = {index}.0D AS DOUBLE)"
        else:
            value = f"CAST({_q(working_name(s.column, 'imputed'))} AS DOUBLE)"
        parts.append(f"{value} AS {_q(f'feature_{s.slot}')}")
        if s.hi == s.lo:
            scaled = "0.5D"
        elif (s.lo, s.hi) == (0.0, 1.0):
            scaled = value
        else:
            scaled = f"({value} - {_sql_double(s.lo)}) / {_sql_double(s.hi - s.lo)}"
        parts.append(f"{scaled} AS {_q(f'scaled_{s.slot}')}")
    cases = " ".join(f"WHEN {_sql_string(level)} THEN {i}.0D" for i, (level, _) in enumerate(state.label_levels))
    parts.append(f"CASE {_q(LABEL_TEXT)} {cases} END AS {_q(LABEL)}" if cases else f"CAST(NULL AS DOUBLE) AS {_q(LABEL)}")
    return "SELECT " + ",\n  ".join(parts) + " FROM __THIS__"


def build_preprocessing_model(state: PreprocessingState) -> PipelineModel:
    """Stock MLlib stages that apply ``state``; save and load as a PipelineModel."""
    spec = state.spec
    required = list(spec.required_categoricals)
    optional = list(spec.optional_categoricals)
    stages = [
        SQLTransformer(statement=prepare_statement(state)),
        # Required categoricals: null or unseen drops the row.
        StringIndexerModel.from_arrays_of_labels(
            [[lv for lv, _ in state.vocabularies[c]] for c in required],
            inputCols=required,
            outputCols=[working_name(c, "index") for c in required],
            handleInvalid="skip",
        ),
        # Optional categoricals are filled first; an unseen level when scoring
        # gets the extra index and so an all-zero block, like the last level.
        StringIndexerModel.from_arrays_of_labels(
            [[lv for lv, _ in state.vocabularies[c]] for c in optional],
            inputCols=[working_name(c, "filled") for c in optional],
            outputCols=[working_name(c, "index") for c in optional],
            handleInvalid="keep",
        ),
        SQLTransformer(statement=encode_statement(state)),
        VectorAssembler(inputCols=[f"feature_{s.slot}" for s in state.slots], outputCol=FEATURES, handleInvalid="keep"),
        VectorAssembler(inputCols=[f"scaled_{s.slot}" for s in state.slots], outputCol=SCALED, handleInvalid="keep"),
    ]
    return PipelineModel(stages=stages)


def fit_preprocessing_model(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[PipelineModel, PreprocessingState]:
    state = fit_preprocessing(df, spec)
    return build_preprocessing_model(state), state


# ---------------------------------------------------------------- outputs


def slot_rows(transformed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per input row and slot: keys, slot, feature, scaled and label."""
    from pyspark.ml.functions import vector_to_array

    return transformed.select(
        *keys,
        F.col(LABEL).alias("label"),
        F.posexplode(F.arrays_zip(vector_to_array(F.col(FEATURES)).alias("f"),
                                  vector_to_array(F.col(SCALED)).alias("s"))).alias("slot", "v"),
    ).select(*keys, F.col("slot").cast("int").alias("slot"), F.col("v.f").alias("feature"),
             F.col("v.s").alias("scaled"), "label")


def layout_rows(state: PreprocessingState) -> list[tuple]:
    return [(s.slot, s.column, s.level, s.lo, s.hi) for s in state.slots]
