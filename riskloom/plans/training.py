"""Training jobs: forest and boosted-tree default classifiers, hold-out
evaluation, persistence checks and retraining from the prediction log.

Training always splits first (by a hash of ``seq``), then fits the
preprocessing and the classifier on the training part only, so the held-out
part never informs any fitted value.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import workspace
from riskloom.operators import calibration, models
from riskloom.operators.models import BOOSTED, FOREST
from riskloom.schema import APPLICATION_FIELDS, DEFAULT_SPEC
from riskloom.sources import prediction_store as store
from riskloom.sources.tables import read_loan_history, read_prediction_log_table, read_table

SCORED_COLUMNS = ("seq", "Default", "probability", "prediction")

DEPTHS = (4, 7, 10)
FOLDS = 3

_REGISTRY = T.StructType([T.StructField("model", T.StringType()), T.StructField("published", T.TimestampType()),
                          T.StructField("history", T.StringType())])


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("Default").isNotNull())


def train_and_score_holdout(history: DataFrame, kind: str, path: str) -> DataFrame:
    """Split, train on the training part, save to ``path``, score the test part."""
    train, test = models.split_train_test(labelled(history))
    model = models.train_classifier(train, kind)
    models.save_model(model, path)
    return models.score(model, test, ["seq", "Default"]).select(*SCORED_COLUMNS)


def _registry(spark: SparkSession, folder: str, kind: str, purpose: str) -> str:
    return workspace.lasting_folder(spark, folder, f"{purpose}/{kind}")


def _record(spark: SparkSession, registry: str, path: str, history: str | None = None) -> None:
    now = datetime.datetime.now(datetime.timezone.utc)
    spark.createDataFrame([(path, now, history)], _REGISTRY).coalesce(1).write.mode("append").parquet(registry)


def _records(spark: SparkSession, registry: str) -> DataFrame:
    rows = read_table(spark, registry, _REGISTRY)
    return spark.createDataFrame([], _REGISTRY) if rows is None else rows


def make_current(spark: SparkSession, folder: str, path: str, kind: str = FOREST) -> None:
    """Record the completely saved model at ``path`` as the one that scoring
    ``folder``'s applications uses from now on, in every process.

    Records are only added, so a failed run leaves the earlier model current.
    Only training and rollout do this; measuring a model never changes the one in use.
    """
    _record(spark, _registry(spark, folder, kind, "current-models"), path)


def current_model_path(spark: SparkSession, folder: str, kind: str = FOREST) -> str | None:
    """The location recorded last by :func:`make_current`, or None."""
    return _records(spark, _registry(spark, folder, kind, "current-models")).agg(F.max_by("model", "published")).first()[0]


def fingerprint(history: DataFrame) -> str:
    """Changes with any change of the rows, and with nothing else: one aggregation."""
    row = F.xxhash64(*history.columns)
    n, mixed, total = history.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).first()
    return f"{n}:{mixed}:{total}"


def history_model_path(spark: SparkSession, folder: str, kind: str = FOREST) -> str:
    """A saved model trained on the training part of exactly the present loan history.

    One saved earlier is used again as long as the history has not changed.
    """
    history = read_loan_history(spark, folder)
    state = fingerprint(history)
    registry = _registry(spark, folder, kind, "history-models")
    path = _records(spark, registry).where(F.col("history") == state).agg(F.max_by("model", "published")).first()[0]
    if path is None:
        path = workspace.fresh_folder(spark, f"models/{kind}")
        train, _ = models.split_train_test(labelled(history))
        models.save_model(models.train_classifier(train, kind), path)
        _record(spark, registry, path, state)
    return path


def saved_model_path(spark: SparkSession, folder: str, kind: str = FOREST) -> str:
    """The current model for ``folder``; the one of its history when none was made current yet."""
    path = current_model_path(spark, folder, kind)
    if path is None:
        path = history_model_path(spark, folder, kind)
        make_current(spark, folder, path, kind)
    return path


def _train_job(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Train anew, score the test part, and make the new model current."""
    path = workspace.fresh_folder(spark, f"models/{kind}")
    history = read_loan_history(spark, folder)
    out = train_and_score_holdout(history, kind, path)
    _record(spark, _registry(spark, folder, kind, "history-models"), path, fingerprint(history))
    make_current(spark, folder, path, kind)
    return out


def score_holdout(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The test part of the history, scored by the model of its training part; the current model stays."""
    model = models.load_model(history_model_path(spark, folder, kind))
    _, test = models.split_train_test(labelled(read_loan_history(spark, folder)))
    return models.score(model, test, ["seq", "Default"]).select(*SCORED_COLUMNS)


def train_forest_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return _train_job(spark, folder, FOREST)


def train_boosted_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return _train_job(spark, folder, BOOSTED)


def split_train_test_job(spark: SparkSession, folder: str) -> DataFrame:
    history = read_loan_history(spark, folder)
    return history.select("seq", models.split_part(F.col("seq")).alias("part"))


def evaluate_holdout_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = []
    for kind in (FOREST, BOOSTED):
        scored = score_holdout(spark, folder, kind).persist()
        counts = scored.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("Default") == 1, 1)).alias("d")).first()
        rows.append((kind, int(counts["n"]), int(counts["d"]), models.auc(scored)))
        scored.unpersist()
    return spark.createDataFrame(rows, "model string, test_rows bigint, defaults bigint, auc double")


def holdout_confusion_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the forest's hold-out predictions meet the observed outcome: one row
    per (Default, prediction) pair with its count, so the share of defaults the
    model flags at its 0.5 threshold is visible next to its ranking quality."""
    scored = score_holdout(spark, folder, FOREST)
    return scored.groupBy("Default", "prediction").agg(F.count(F.lit(1)).alias("count"))


def field_importance(model: PipelineModel, test: DataFrame) -> list[tuple[str, float, float, float, int]]:
    """(column, auc, auc_without, loss, importance_rank) per model field: how much
    the ranking of ``test`` suffers when the field has one value everywhere.

    All scores cover the rows that the model can score with their own values.
    """
    rows = test.where(models.scoreable(model)).persist()
    try:
        auc = models.auc(models.score(model, rows, ["Default"]))
        without = {c: models.auc(models.score(model, models.without_field(model, rows, c), ["Default"]))
                   for c in (*DEFAULT_SPEC.categoricals, *DEFAULT_SPEC.numerics)}
    finally:
        rows.unpersist()
    ordered = sorted(without, key=lambda c: (without[c] - auc, c))
    return [(c, auc, without[c], auc - without[c], rank) for rank, c in enumerate(ordered, 1)]


def rank_field_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which application fields drive the forest's hold-out quality, without retraining per field."""
    model = models.load_model(history_model_path(spark, folder))
    _, test = models.split_train_test(labelled(read_loan_history(spark, folder)))
    return spark.createDataFrame(field_importance(model, test),
                                 "column string, auc double, auc_without double, loss double, importance_rank int")


def cross_validated_aucs(train: DataFrame, candidates: list[dict], folds: int = FOLDS) -> list[float]:
    """Per candidate's settings the mean AUC of a forest fitted on all folds but one and measured on that one."""
    scores = []
    for fold in range(folds):
        held = models.in_fold(F.col("seq"), folds, fold)
        fitted = models.train_classifiers(train.where(~held), candidates)
        scores.append([models.auc(models.score(model, train.where(held), ["Default"])) for model in fitted])
    return [sum(aucs) / folds for aucs in zip(*scores)]


def tune_forest_depth(history: DataFrame, path: str, depths: tuple[int, ...] = DEPTHS,
                      params: dict | None = None) -> list[tuple[int, float, bool, float | None]]:
    """(depth, auc, chosen, test_auc) per candidate; the chosen model is saved to ``path``.

    The depth is chosen on the training part alone, ties going to the smaller
    one; only the chosen model, fitted on the whole part, meets the test rows.
    ``params`` overrides the forest's other settings.
    """
    train, test = models.split_train_test(labelled(history))
    ordered = sorted(depths)
    means = dict(zip(ordered, cross_validated_aucs(train, [{**(params or {}), "maxDepth": d} for d in ordered])))
    best = max(means, key=means.get)
    model = models.train_classifier(train, FOREST, params={**(params or {}), "maxDepth": best})
    models.save_model(model, path)
    test_auc = models.auc(models.score(model, test, ["Default"]))
    return [(d, auc, d == best, test_auc if d == best else None) for d, auc in means.items()]


def tune_forest_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tune_forest_depth(read_loan_history(spark, folder), workspace.fresh_folder(spark, "models/tuned"))
    return spark.createDataFrame(rows, "depth int, auc double, chosen boolean, test_auc double")


def calibrate_default_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with calibrated probabilities and balanced predictions.

    The forest learns from four fifths of the training part, calibration and
    threshold from the rest; all are saved as one model, which scores the test part.
    """
    train, test = models.split_train_test(labelled(read_loan_history(spark, folder)))
    held = models.in_fold(F.col("seq"), 5, 0)
    model = calibration.calibrate(models.train_classifier(train.where(~held)), train.where(held))
    path = models.save_model(model, workspace.fresh_folder(spark, "models/calibrated"))
    return calibration.score_calibrated(models.load_model(path), test, ["seq", "Default"])


def persist_reload_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save twice with overwrite, load back, and score the whole history
    with both models side by side (no join: the second model scores the first
    one's output)."""
    history = read_loan_history(spark, folder)
    train, _ = models.split_train_test(labelled(history))
    model = models.train_classifier(train, FOREST)
    path = workspace.fresh_folder(spark, "models/forest")
    models.save_model(model, path)
    models.save_model(model, path)
    loaded = models.load_model(path)
    before = models.score(model, history, ["seq", *APPLICATION_FIELDS]).select(
        "seq", *APPLICATION_FIELDS, F.col("prediction").alias("prediction_before"),
        F.col("probability").alias("probability_before"))
    both = models.score(loaded, before, ["seq", "prediction_before", "probability_before"])
    return both.select("seq", "prediction_before", F.col("prediction").alias("prediction_after"),
                       "probability_before", F.col("probability").alias("probability_after"))


def retrain_from_log(spark: SparkSession, log: DataFrame, export_path: str, models_root: str,
                     kind: str = FOREST) -> tuple[DataFrame, str]:
    """Export the log, train on the export's ``Default`` labels, publish a new version.

    The old prediction and store key are dropped; rows sharing a ``seq`` stay
    on one side of the split. The new model is saved under a new versioned
    folder, so the live model is untouched until the caller switches to the
    returned location.
    """
    store.export_predictions_csv(log, export_path)
    exported = store.read_prediction_export(spark, export_path).drop("prediction")
    train, test = models.split_train_test(labelled(exported))
    model = models.train_classifier(train, kind)
    version = f"{models_root}/v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    models.save_model(model, version)
    return models.score(model, test, ["seq", "Default"]).select(*SCORED_COLUMNS), version


def retrain_from_log_job(spark: SparkSession, folder: str) -> DataFrame:
    out, _ = retrain_from_log(spark, read_prediction_log_table(spark, folder),
                              workspace.fresh_folder(spark, "prediction-export"),
                              workspace.fresh_folder(spark, "models/retrained"))
    return out

