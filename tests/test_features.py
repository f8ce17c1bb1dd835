"""Preprocessing: fills, vocabularies, encodings, vectors, against reference SQL
and against the edge cases of the fitted stages."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, assert_matches_sql_by_key

from riskloom.operators import preprocessing as pp
from riskloom.plans import features as fe
from riskloom.schema import HISTORY_SCHEMA

SQL_JOBS = [
    ("numeric_fill_values", fe.NUMERIC_FILL_VALUES_SQL),
    ("impute_numeric_means", fe.IMPUTE_NUMERIC_MEANS_SQL),
    ("category_vocabularies", fe.CATEGORY_VOCABULARIES_SQL),
    ("index_categories", fe.INDEX_CATEGORIES_SQL),
    ("one_hot_encode", fe.ONE_HOT_ENCODE_SQL),
    ("assemble_features", fe.ASSEMBLE_FEATURES_SQL),
    ("index_label", fe.INDEX_LABEL_SQL),
    ("feature_layout", fe.FEATURE_LAYOUT_SQL),
    ("scale_min_max", fe.SCALE_MIN_MAX_SQL),
    ("preprocess_features", fe.PREPROCESS_FEATURES_SQL),
    ("fill_unknown_categories", fe.FILL_UNKNOWN_CATEGORIES_SQL),
    ("fill_missing_label", fe.FILL_MISSING_LABEL_SQL),
    ("select_model_columns", fe.SELECT_MODEL_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[n for n, _ in SQL_JOBS])
def test_feature_jobs_match_sql(spark, small, name, sql):
    assert_matches_sql(getattr(fe, f"{name}_job")(spark, small), small, sql)


@pytest.mark.parametrize("name,sql", [SQL_JOBS[2], SQL_JOBS[7]], ids=["vocab", "layout"])
def test_feature_jobs_match_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(fe, f"{name}_job")(spark, odd), odd, sql)


def test_preprocessing_matches_sql_on_odd_rows(spark, odd):
    assert_matches_sql_by_key(fe.preprocess_features_job(spark, odd), odd, fe.PREPROCESS_FEATURES_SQL, ["seq", "slot"])


def test_saved_preprocessing_reloads_identically(spark, small):
    assert_matches_sql(fe.persist_reload_preprocessor_job(spark, small), small, fe.PREPROCESS_FEATURES_SQL)


def test_feature_csv_round_trip_and_refuses_overwrite(spark, small):
    from riskloom import workspace
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, small)
    model, state = pp.fit_preprocessing_model(history)
    path = workspace.fresh_folder(spark, "features-csv-test")
    fe.write_feature_csv(model.transform(history), state, path, ["seq"])
    from pyspark.sql import types as T

    back = fe.read_feature_csv(spark, path, state.width, [("seq", T.LongType())])
    assert_matches_sql(back, small, fe.PREPROCESS_FEATURES_SQL)
    with pytest.raises(Exception):
        fe.write_feature_csv(model.transform(history), state, path, ["seq"])
    assert spark.read.option("header", True).csv(path).count() == back.select("seq").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, small):
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, small)
    one = fe.preprocess_features(history.coalesce(1)).collect()
    many = fe.preprocess_features(history.repartition(7).sortWithinPartitions("LoanID")).collect()
    def key(r):
        return (r.seq, r.slot)

    assert sorted(one, key=key) == sorted(many, key=key)


# ----------------------------------------------------------- edge cases


def _history(spark, rows):
    """Rows of (seq, field=value...) into the history schema; other fields null."""
    full = []
    for seq, fields in rows:
        rec = {f.name: None for f in HISTORY_SCHEMA.fields}
        rec.update(fields, seq=seq)
        full.append(tuple(rec[f.name] for f in HISTORY_SCHEMA.fields))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


BASE = {"Education": "PhD", "EmploymentType": "Full-time", "MaritalStatus": "Single", "HasMortgage": "No",
        "Age": 30, "Income": 50000, "LoanAmount": 10000, "CreditScore": 600, "MonthsEmployed": 10,
        "NumCreditLines": 2, "InterestRate": 5.0, "LoanTerm": 36, "DTIRatio": 0.2, "Default": 0}


def _varied(i, **over):
    rec = dict(BASE)
    rec.update(Education=["PhD", "Master's"][i % 2], EmploymentType=["Full-time", "Part-time"][i % 2],
               MaritalStatus=["Single", "Married"][i % 2], HasMortgage=["No", "Yes"][i % 2],
               HasDependents=["No", "Yes"][i % 2], LoanPurpose=["Home", "Auto"][i % 2],
               HasCoSigner=["No", "Yes"][i % 2])
    rec.update(over)
    return rec


def test_integer_mean_is_truncated(spark):
    df = _history(spark, [(i, _varied(i, Age=a)) for i, a in enumerate([1, 2, 2, None])])
    means, fills = pp.fit_numeric_fills(df)
    assert fills["Age"] == 1.0 and abs(means["Age"] - 5 / 3) < 1e-12


def test_double_mean_skips_nan_and_null(spark):
    df = _history(spark, [(i, _varied(i, InterestRate=v)) for i, v in enumerate([1.0, 2.0, float("nan"), None])])
    _, fills = pp.fit_numeric_fills(df)
    assert fills["InterestRate"] == 1.5
    out = fe.impute_numeric_means(df).orderBy("seq").collect()
    assert [r.InterestRate for r in out] == [1.0, 2.0, 1.5, 1.5]


def test_all_null_numeric_fails_the_fit(spark):
    df = _history(spark, [(i, _varied(i, Income=None)) for i in range(4)])
    with pytest.raises(ValueError, match="Income"):
        pp.fit_numeric_fills(df)


def test_frequency_ties_break_by_code_point(spark):
    values = ["b", "a", "c", "c", "B", None]
    df = _history(spark, [(i, _varied(i, Education=v)) for i, v in enumerate(values)])
    state = pp.fit_preprocessing(df)
    assert [lv for lv, _ in state.vocabularies["Education"]] == ["c", "B", "a", "b"]


def test_indexers_are_chained(spark):
    # The second field counts only rows whose first field is non-null.
    pairs = [(None, "y"), (None, "y"), ("p", "y"), ("p", "x"), ("q", "x")]
    df = _history(spark, [(i, _varied(i, Education=e, EmploymentType=t)) for i, (e, t) in enumerate(pairs)])
    state = pp.fit_preprocessing(df)
    assert [lv for lv, _ in state.vocabularies["EmploymentType"]] == ["x", "y"]


def test_one_level_field_cannot_be_encoded(spark):
    df = _history(spark, [(i, _varied(i, HasMortgage="No")) for i in range(4)])
    with pytest.raises(ValueError, match="HasMortgage"):
        pp.fit_preprocessing(df)


def test_unseen_and_null_required_levels_are_dropped_and_scaling_is_not_clamped(spark):
    train = _history(spark, [(i, _varied(i, Age=a)) for i, a in enumerate([0, 10, 0, 10])])
    model, state = pp.fit_preprocessing_model(train)
    new = _history(spark, [(10, _varied(0, Age=20)), (11, _varied(1, Age=-5)),
                           (12, _varied(0, Education="Unseen")), (13, _varied(0, Education=None))])
    out = pp.slot_rows(model.transform(new), ["seq"]).collect()
    age_slot = [s.slot for s in state.slots if s.column == "Age"][0]
    got = {r.seq: r.scaled for r in out if r.slot == age_slot}
    assert got == {10: 2.0, 11: -0.5}


def test_unlabelled_rows_form_their_own_class(spark):
    rows = [(i, _varied(i, Default=d)) for i, d in enumerate([0, 0, 0, 1, None, None])]
    out = {r.seq: (r.Default, r.label) for r in fe.index_label(_history(spark, rows)).collect()}
    assert out[0] == (0, 0.0) and out[4] == (-1, 1.0) and out[3] == (1, 2.0)


def test_missing_model_field_fails_early(spark, small):
    from riskloom.sources.tables import read_loan_history

    with pytest.raises(ValueError, match="DTIRatio"):
        fe.select_model_columns(read_loan_history(spark, small).drop("DTIRatio"))


def test_category_indexes_can_be_written_as_a_table(spark, small, tmp_path):
    out = fe.index_categories_job(spark, small)
    out.write.parquet(f"{tmp_path}/indexes")
    assert sorted(spark.read.parquet(f"{tmp_path}/indexes").collect()) == sorted(out.collect())
