"""Default classifiers: keyed split, training, persistence and scoring.

A trained model is one ``PipelineModel``: the preprocessing stages, the
classifier, and an ``IndexToString`` stage that maps the predicted class index
back to the target's own value. Saved with MLlib's writer it records every
stage's class, so loading needs no statement of the classifier kind.
Scoring is ``transform`` plus a projection: no join and no Python UDF, so it
runs unchanged on batch and streaming DataFrames and keeps each raw record.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.operators import preprocessing as pp
from riskloom.operators.layout import spread
from riskloom.schema import DEFAULT_SPEC, FeatureSpec

SEED = 42
TRAIN_FRACTION = 0.8

CLASS_INDEX = "class_index"
CLASS_PROBABILITY = "class_probability"
CLASS_RAW = "class_raw"
PREDICTED_VALUE = "predicted_default"

FOREST = "forest"
BOOSTED = "boosted"


# ---------------------------------------------------------------- split


def split_part(key: Column, seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """``train`` or ``test`` as a function of the key and seed only.

    A 64-bit hash of (seed, key) mapped to [0, 1); rows sharing a key share a
    part, for any partitioning, order or run.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), key)
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def split_train_test(df: DataFrame, key: str = "seq", seed: int = SEED,
                     train_fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    part = split_part(F.col(key), seed, train_fraction)
    return df.where(part == "train"), df.where(part == "test")


def in_fold(key: Column, folds: int, fold: int, seed: int = SEED) -> Column:
    """True for the keys of one of ``folds`` parts of about equal size, a
    function of key and seed that is independent of :func:`split_part`."""
    return F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), key), F.lit(folds)) == fold


# ---------------------------------------------------------------- training


def classifier(kind: str, seed: int = SEED, params: dict | None = None):
    """The estimator for ``kind``: a 100-tree forest of depth 10, or 20 rounds
    of depth-5 boosted trees with step 0.1; ``params`` overrides settings."""
    # A larger statistics budget splits more nodes per pass over the data; see statistics_megabytes for large tables.
    common = dict(featuresCol=pp.SCALED, labelCol=pp.LABEL, predictionCol=CLASS_INDEX, seed=seed, maxMemoryInMB=1024)
    # Rows walk down the trees again on every level. A cache of their nodes holds one id per row and tree, three
    # levels at a time; on large tables it fills the memory and is written to disk anew on every level.
    if kind == FOREST:
        est = RandomForestClassifier(numTrees=100, maxDepth=10, cacheNodeIds=False, checkpointInterval=-1, **common)
    elif kind == BOOSTED:
        est = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, cacheNodeIds=False, checkpointInterval=10, **common)
    else:
        raise ValueError(f"unknown classifier kind {kind!r}")
    if params:
        est = est.setParams(**params)
    return est.setProbabilityCol(CLASS_PROBABILITY).setRawPredictionCol(CLASS_RAW)


def training_partitions(rows: int) -> int:
    """Partitions for ``rows`` training rows. Trees are grown from samples drawn
    per partition, so their number follows the rows and never the cluster.

    On every level each partition sends statistics of all open nodes of all
    trees, however few rows it has, so large tables get large partitions."""
    return max(1, min(-(-rows // 5_000), 64 + rows // 250_000))


def statistics_megabytes(rows: int) -> int:
    """Megabytes of node statistics that a forest collects in one pass over ``rows`` training rows.

    Every row changes statistics all over this memory. On large tables it has to fit into a core's cache, which is
    worth the additional passes; on small tables a pass costs more than it spares."""
    return 1024 if rows < 200_000 else 1


def training_frame(prepared: DataFrame, partitions: int, key: str = "seq") -> DataFrame:
    """Hash-partition by key and sort within partitions, so the trees see the
    same rows in the same order whatever the input partitioning."""
    return prepared.repartition(partitions, key).sortWithinPartitions(key)


def train_classifier(labelled: DataFrame, kind: str = FOREST, seed: int = SEED, key: str = "seq",
                     spec: FeatureSpec = DEFAULT_SPEC, partitions: int | None = None,
                     params: dict | None = None) -> PipelineModel:
    """Fit preprocessing and a classifier on labelled rows (no null target)."""
    return train_classifiers(labelled, [params or {}], kind, seed, key, spec, partitions)[0]


def train_classifiers(labelled: DataFrame, candidates: list[dict], kind: str = FOREST, seed: int = SEED, key: str = "seq",
                      spec: FeatureSpec = DEFAULT_SPEC, partitions: int | None = None) -> list[PipelineModel]:
    """One model per candidate's settings, each as :func:`train_classifier` fits it alone.

    The candidates learn from the same rows, so they share the fitted preprocessing and its vectors.
    The training rows are cached for the two preprocessing passes and dealt into
    partitions before they become vectors, which are several times as large; the
    vectors are cached for the passes of the tree ensembles, without the rows.
    """
    spark = labelled.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    rows = spread(labelled).persist()
    prepared = None
    try:
        prep, state = pp.fit_preprocessing_model(rows, spec)
        if len(state.label_levels) < 2:
            raise ValueError("training needs at least two target values")
        count = rows.count()
        n = partitions or training_partitions(count)
        dealt = training_frame(rows.select(key, *spec.model_fields), n, key)
        prepared = prep.transform(dealt).select(pp.SCALED, pp.LABEL).persist()
        prepared.count()
        rows.unpersist()
        budget = {"maxMemoryInMB": statistics_megabytes(count)} if kind == FOREST else {}
        fitted = [classifier(kind, seed, budget | params).fit(prepared) for params in candidates]
    finally:
        if prepared is not None:
            prepared.unpersist()
        rows.unpersist()
    back = IndexToString(inputCol=CLASS_INDEX, outputCol=PREDICTED_VALUE, labels=[lv for lv, _ in state.label_levels])
    return [PipelineModel(stages=[*prep.stages, trees, back]) for trees in fitted]


# ---------------------------------------------------------------- persistence


def save_model(model: PipelineModel, path: str) -> str:
    """Save with overwrite; saving twice to the same place succeeds."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---------------------------------------------------------------- scoring


def target_levels(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("model has no stage mapping classes back to target values")


def required_vocabularies(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, list[str]]:
    """Known levels of the required categoricals, read from the saved indexer."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and list(stage.getInputCols()) == list(spec.required_categoricals):
            return dict(zip(spec.required_categoricals, [list(a) for a in stage.labelsArray]))
    raise ValueError("model has no indexer for the required categoricals")


def scoreable(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """True when every required categorical is non-null and known to the model."""
    cond = F.lit(True)
    for c, levels in required_vocabularies(model, spec).items():
        cond = cond & F.coalesce(F.col(c).isin(levels), F.lit(False))
    return cond


def score(model: PipelineModel, df: DataFrame, keep: list[str], positive: str = "1") -> DataFrame:
    """``keep`` columns unchanged, ``prediction`` (int, in the target's own
    values) and ``probability`` (of the target value ``positive``).

    Rows the preprocessing drops (null or unseen required categoricals) are
    not returned.
    """
    levels = target_levels(model)
    out = model.transform(df)
    prob = (vector_to_array(F.col(CLASS_PROBABILITY))[levels.index(positive)] if positive in levels
            else F.lit(0.0))
    return out.select(*keep, F.col(PREDICTED_VALUE).cast("int").alias("prediction"), prob.alias("probability"))


def auc(scored: DataFrame, label: str = "Default", score_col: str = "probability") -> float:
    """Area under the ROC curve; tied scores count one half (no binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="__label", metricName="areaUnderROC",
                                       numBins=0)
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                           F.col(label).cast("double").alias("__label"))))


def without_field(model: PipelineModel, df: DataFrame, column: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``df`` with one value of ``column`` everywhere, so it tells the model nothing:
    the commonest training level of a categorical, the saved fill of a numeric."""
    if column in spec.numerics:  # the model fills a null itself
        return df.withColumn(column, F.lit(None).cast(df.schema[column].dataType))
    names = (column, pp.working_name(column, "filled"))
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            for name, levels in zip(stage.getInputCols(), stage.labelsArray):
                if name in names:
                    return df.withColumn(column, F.lit(levels[0]))
    raise ValueError(f"the model does not use {column!r}")
