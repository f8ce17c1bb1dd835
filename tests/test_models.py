"""Training and scoring: keyed split, hold-out quality, persistence, scoring
semantics (raw records kept, predictions in the target's own values)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import models
from riskloom.plans import training as tr
from riskloom.schema import HISTORY_SCHEMA


def test_split_is_keyed_and_repeatable(spark, small):
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, small)
    one = {r.seq: r.part for r in history.coalesce(1).select("seq", models.split_part(F.col("seq")).alias("part")).collect()}
    many = {r.seq: r.part for r in history.repartition(4).select("seq", models.split_part(F.col("seq")).alias("part")).collect()}
    assert one == many
    n = len(one)
    share = sum(1 for p in one.values() if p == "train") / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5
    train, test = models.split_train_test(history)
    assert train.count() + test.count() == n
    assert train.join(test, "seq").count() == 0


def test_holdout_quality_gate(spark):
    from conftest import data_dir

    result = {r.model: r for r in tr.evaluate_holdout_auc_job(spark, data_dir("sf0.01")).collect()}
    for kind in ("forest", "boosted"):
        assert result[kind].defaults >= 50
        assert result[kind].auc >= 0.72


def test_reloaded_classifier_scores_identically(spark, small):
    out = tr.persist_reload_classifier_job(spark, small)
    assert out.count() > 0
    assert out.where("prediction_before <> prediction_after OR probability_before <> probability_after").count() == 0


def _rows(spark, recs):
    full = []
    for seq, fields in recs:
        rec = {f.name: None for f in HISTORY_SCHEMA.fields}
        rec.update(fields, seq=seq)
        full.append(tuple(rec[f.name] for f in HISTORY_SCHEMA.fields))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def _synthetic(i, default):
    # Invented applications: the unemployed without a co-signer default.
    unemployed = i % 3 == 0
    return {"Education": ["PhD", "Master's"][i % 2], "EmploymentType": "Unemployed" if unemployed else "Full-time",
            "MaritalStatus": ["Single", "Married"][i % 2], "HasMortgage": ["No", "Yes"][i % 2],
            "HasDependents": ["No", "Yes"][i % 2], "LoanPurpose": ["Home", "Auto"][i % 2],
            "HasCoSigner": "No" if i % 2 == 0 else "Yes", "Age": 20 + i % 40, "Income": 40000 + i,
            "LoanAmount": 5000 + i, "CreditScore": 500 + i % 300, "MonthsEmployed": i % 100, "NumCreditLines": 1 + i % 5,
            "InterestRate": 5.0 + (i % 10), "LoanTerm": 36, "DTIRatio": 0.3, "Default": default}


def test_predictions_keep_the_targets_meaning_when_defaults_are_the_majority(spark):
    recs = [(i, _synthetic(i, 0 if (i % 3 == 0 and i % 2 == 1) else 1)) for i in range(300)]
    train = _rows(spark, recs)
    model = models.train_classifier(train, models.BOOSTED)
    assert models.target_levels(model)[0] == "1"
    scored = {r.seq: r for r in models.score(model, train, ["seq", "Default"]).collect()}
    assert all(r.prediction == r.Default for r in scored.values())
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in scored.values())


def test_scoring_keeps_raw_values_and_needs_no_target(spark, small):
    model = models.load_model(tr.saved_model_path(spark, small))
    rec = _synthetic(3, None)
    rec.update(Age=None, Education="PhD", EmploymentType="Full-time", MaritalStatus="Single", HasMortgage="No",
               InterestRate=float("nan"))
    out = models.score(model, _rows(spark, [(99, rec)]), ["seq", "Age", "InterestRate", "Default"]).collect()
    assert len(out) == 1 and out[0].Age is None and out[0].Default is None and out[0].prediction in (0, 1)
    assert out[0].InterestRate != out[0].InterestRate


def test_retraining_publishes_a_new_version(spark, small):
    from riskloom import workspace
    from riskloom.sources.tables import read_prediction_log_table

    root = workspace.fresh_folder(spark, "models")
    out, path = tr.retrain_from_log(spark, read_prediction_log_table(spark, small),
                                    workspace.fresh_folder(spark, "export"), root)
    assert path.startswith(root + "/v")
    loaded = models.load_model(path)
    assert models.target_levels(loaded)
    assert set(r.prediction for r in out.collect()) <= {0, 1}


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_training_is_repeatable(spark, small, kind):
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, small).where("Default IS NOT NULL")
    a = models.score(models.train_classifier(history, kind), history, ["seq"]).collect()
    b = models.score(models.train_classifier(history.repartition(3), kind), history, ["seq"]).collect()
    assert sorted(a) == sorted(b)


def test_confusion_counts_cover_the_holdout(spark, small):
    counts = tr.holdout_confusion_counts_job(spark, small).collect()
    holdout = tr.train_forest_model_job(spark, small)
    assert sum(r["count"] for r in counts) == holdout.count()
    assert {(r.Default, r.prediction) for r in counts} <= {(0, 0), (0, 1), (1, 0), (1, 1)}


def test_fields_of_the_rule_rank_first(spark):
    # Invented applications, some without a purpose: only the unemployed without a co-signer default.
    recs = [(i, _synthetic(i, 1 if i % 3 == 0 and i % 2 == 0 else 0) | ({"LoanPurpose": None} if i % 7 == 0 else {}))
            for i in range(600)]
    rows = _rows(spark, recs + [(900, _synthetic(0, 1) | {"Education": None})])
    model = models.train_classifier(rows, models.FOREST, params={"numTrees": 10, "maxDepth": 5})
    ranked = tr.field_importance(model, rows)
    scored = models.score(model, rows, ["Default"]).collect()
    hits = [r.probability for r in scored if r.Default == 1]
    others = [r.probability for r in scored if r.Default == 0]
    plain = sum((h > o) + (h == o) / 2 for h in hits for o in others) / (len(hits) * len(others))
    assert [r[4] for r in ranked] == list(range(1, 17)) and len({r[0] for r in ranked}) == 16
    assert all(auc == pytest.approx(plain) and loss == auc - without for _, auc, without, loss, _ in ranked)
    assert ranked[0][0] == "EmploymentType" and ranked[0][3] > 0.05


def test_depth_is_chosen_without_the_test_part(spark, small):
    from riskloom import workspace
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, small)
    few = {"numTrees": 5}
    path = workspace.fresh_folder(spark, "tuned")
    rows = tr.tune_forest_depth(history, path, depths=(5, 2), params=few)
    assert [r[0] for r in rows] == [2, 5] and sum(r[2] for r in rows) == 1
    best = max(rows, key=lambda r: r[1])
    assert best[2] and all((r[3] is None) != r[2] for r in rows)
    _, test = models.split_train_test(tr.labelled(history))
    assert models.auc(models.score(models.load_model(path), test, ["Default"])) == pytest.approx(best[3])
    flipped = history.withColumn("Default", F.when(models.split_part(F.col("seq")) == "test", 1 - F.col("Default"))
                                 .otherwise(F.col("Default")))
    again = tr.tune_forest_depth(flipped, workspace.fresh_folder(spark, "tuned"), depths=(5, 2), params=few)
    assert [r[:3] for r in again] == [r[:3] for r in rows]


RULE = "CASE WHEN EmploymentType = 'Unemployed' AND HasCoSigner = 'No' THEN 1 ELSE 0 END"


@pytest.mark.parametrize("kind,params", [
    ("forest", {"numTrees": 5, "maxDepth": 4, "featureSubsetStrategy": "all"}),
    ("boosted", {"maxIter": 3, "maxDepth": 4}),
])
def test_rule_model_survives_save_load_and_scores_like_sql(spark, small, kind, params):
    from conftest import assert_matches_sql
    from riskloom import workspace
    from riskloom.sources.tables import read_loan_history

    # The history relabelled by a rule a small ensemble learns exactly.
    history = read_loan_history(spark, small)
    clean = history.where("EmploymentType IN ('Full-time', 'Part-time', 'Unemployed') AND HasCoSigner IN ('Yes', 'No')")
    relabelled = clean.withColumn("Default", F.expr(RULE))
    path = models.save_model(models.train_classifier(relabelled, kind, params=params),
                             workspace.fresh_folder(spark, "rule-model"))
    loaded = models.load_model(path)
    scored = models.score(loaded, history, ["seq"]).select("seq", "prediction")
    known = " AND ".join(f"{c} IS NOT NULL" for c in ("Education", "EmploymentType", "MaritalStatus", "HasMortgage"))
    sql = (f"SELECT seq, {RULE} AS prediction FROM loan_history WHERE {known} "
           "AND EmploymentType IN ('Full-time', 'Part-time', 'Unemployed') AND HasCoSigner IN ('Yes', 'No')")
    only_known = scored.join(clean.select("seq"), "seq", "left_semi")
    assert_matches_sql(only_known, small, sql)


def test_large_training_tables_get_large_partitions(spark):
    """Every partition sends statistics of all open tree nodes, so their number must stay far behind the rows."""
    assert [models.training_partitions(n) for n in (0, 5_000, 160_000)] == [1, 1, 32]
    assert models.training_partitions(16_000_000) <= 200
    assert models.training_partitions(100_000_000) >= 400
    assert models.classifier(models.FOREST).getCheckpointInterval() == -1


def test_a_forest_keeps_no_state_per_row_and_tree(spark):
    """One id per row and tree, for several levels at once, would outgrow the executors' memory on large tables."""
    assert not models.classifier(models.FOREST).getCacheNodeIds()


def test_boosting_keeps_no_node_id_per_row(spark):
    assert not models.classifier(models.BOOSTED).getCacheNodeIds()


def test_statistics_of_large_forests_fit_a_cores_cache(spark, small, monkeypatch):
    from riskloom.sources.tables import read_loan_history

    assert models.statistics_megabytes(150_000) == 1024 and models.statistics_megabytes(16_000_000) == 1
    budgets, build = [], models.classifier
    monkeypatch.setattr(models, "classifier", lambda *a: budgets.append(build(*a).getMaxMemoryInMB()) or build(*a))
    monkeypatch.setattr(models, "statistics_megabytes", lambda rows: 1)
    history = read_loan_history(spark, small).where("Default IS NOT NULL")
    model = models.train_classifier(history, params={"numTrees": 3})
    assert budgets == [1] and models.auc(models.score(model, history, ["Default"])) > 0.6


def test_candidates_share_the_preprocessing_of_their_rows(spark, small, monkeypatch):
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, small).where("Default IS NOT NULL")
    candidates = [{"numTrees": 3, "maxDepth": d} for d in (2, 5)]
    alone = [models.train_classifier(history, params=params) for params in candidates]
    fits, fit = [], models.pp.fit_preprocessing_model
    monkeypatch.setattr(models.pp, "fit_preprocessing_model", lambda *a: fits.append(1) or fit(*a))
    together = models.train_classifiers(history, candidates)
    assert len(fits) == 1
    for one, other in zip(alone, together):
        assert sorted(models.score(one, history, ["seq"]).collect()) == sorted(models.score(other, history, ["seq"]).collect())
    assert len(tr.cross_validated_aucs(history, candidates)) == 2 and len(fits) == 1 + tr.FOLDS
