"""Test training jobs and experiments on edge-case tables against exact single-machine reference fits."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import spark_partition_id

from barflow.errors import MissingInputError, TrainingError
from barflow.jobs import experiments, train
from barflow.models.direction import DirectionModel
from barflow.models.store import ModelStore
from barflow.operators.features import FEATURES
from barflow.plans import archive_sql, evaluation, evaluation_sql, training
from barflow.sources.runs import resolve_run_path
from barflow.sources.tables import read_output, read_table, table_path
from tests import brute_force
from tests.brute_force import ReferenceLogisticRegression, split_by_time
from tests.comparing import as_pandas, as_tuples, run_sql
from tests.odd_tables import DAY, FIRST_DAY, FLAT_SERIES, write_table


@pytest.fixture(scope="module")
def rows(odd_dir) -> pd.DataFrame:
    return brute_force.build_labelled_bars(brute_force.read_bars(odd_dir))


@pytest.fixture
def falling_dir(spark, tmp_path) -> str:
    """Return a data directory containing one series with strictly decreasing prices."""
    bars = [
        (day, 1, FIRST_DAY + day * DAY, *[100.0 - day] * 6, FIRST_DAY)
        for day in range(44)
    ]
    write_table(tmp_path, "price_bars", bars)
    return str(tmp_path)


@pytest.mark.usefixtures("at_scale")
def test_saved_model_matches_reference_fit_on_train_split(
    spark, odd_dir, rows, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "barflow"):
        result = train.train(spark, table_path(odd_dir, "price_bars"), str(tmp_path))
    train_rows, test_rows = split_by_time(rows)
    reference = ReferenceLogisticRegression(train_rows)

    scored = as_pandas(result.rows, "bar_id").loc[rows["bar_id"]]
    assert result.rows.count() == len(rows)
    assert scored["split"].tolist() == ["train"] * len(train_rows) + ["test"] * len(
        test_rows
    )
    assert scored["target"].tolist() == rows["target"].tolist()
    assert scored["probability_1"].tolist() == pytest.approx(
        reference.probability(rows), abs=1e-9
    )
    assert scored["prediction"].tolist() == (reference.log_odds(rows) > 0).tolist()

    assert ModelStore(spark, str(tmp_path)).current() == result.model
    assert result.model.features == ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20"]
    assert (result.n_train, result.n_test) == (len(train_rows), len(test_rows))
    assert result.test_accuracy == pytest.approx(reference.accuracy(test_rows))
    assert "weighted avg" in caplog.text


def test_direction_model_matches_reference_on_sample_data(spark, sample_dir):
    rows = brute_force.build_labelled_bars(brute_force.read_bars(sample_dir))
    scored = as_pandas(training.train_direction_model(spark, sample_dir), "bar_id")
    expected = ReferenceLogisticRegression(split_by_time(rows)[0]).probability(
        rows.sort_values("bar_id")
    )
    assert scored["probability_1"].tolist() == pytest.approx(expected, abs=1e-9)


def test_index_model_is_trained_on_daily_bars(spark, odd_dir):
    daily_bars = run_sql(odd_dir, archive_sql.DAILY_INDEX_BARS).to_pandas()
    rows = brute_force.build_labelled_bars(
        daily_bars.assign(series_id=0, bar_id=0, bar_ts=daily_bars["bar_date"])
    )
    scored = as_pandas(training.train_index_model(spark, odd_dir), "bar_date")
    assert scored.index.tolist() == rows["bar_date"].tolist()
    assert scored["probability_1"].tolist() == pytest.approx(
        ReferenceLogisticRegression(split_by_time(rows)[0]).probability(rows)
    )


def test_fallback_uses_ratio_momentum_and_random_split(spark, odd_dir):
    rows = (
        brute_force.build_labelled_bars(brute_force.read_bars(odd_dir), ratio=True)
        .set_index("bar_id")
        .sort_index()
    )
    scored = as_pandas(training.train_fallback_model(spark, odd_dir), "bar_id")
    assert scored.index.equals(rows.index)
    assert scored["momentum_5"].tolist() == pytest.approx(rows["momentum_5"].tolist())
    assert (scored["split"] == "test").sum() == pytest.approx(
        len(rows) / 5, abs=2 * len(rows) ** 0.5
    )
    reference = ReferenceLogisticRegression(rows[scored["split"] == "train"])
    assert scored["probability_1"].tolist() == pytest.approx(
        reference.probability(rows), abs=1e-9
    )


def test_weights_fitted_on_all_rows_minimize_objective(spark, odd_dir, rows):
    terms = as_pandas(training.fit_direction_weights(spark, odd_dir), "term").loc[
        ["intercept", *FEATURES]
    ]
    reference = ReferenceLogisticRegression(rows)
    assert terms["weight"].tolist() == pytest.approx(reference.coefficients, rel=1e-6)
    assert terms["objective"].tolist() == pytest.approx(
        [reference.minimum] * 5, rel=1e-10
    )
    assert set(terms["n_rows"]) == {len(rows)}


@pytest.mark.usefixtures("at_scale")
def test_trains_one_model_per_series(spark, odd_dir, rows, tmp_path):
    """At this slice size, longer series use distributed fitting and the rest are each fitted within a single task."""
    train.train_per_series(read_table(spark, odd_dir, "price_bars"), str(tmp_path))
    models = as_pandas(read_output(spark, str(tmp_path)), "series_id")
    assert set(models.index) == set(rows["series_id"])
    assert not models.loc[FLAT_SERIES, "fitted"]
    for series_id, series_rows in rows.groupby("series_id"):
        model, (train_rows, test_rows) = models.loc[series_id], split_by_time(
            series_rows
        )
        assert (model["n_train"], model["n_test"]) == (len(train_rows), len(test_rows))
        assert model["fitted"] == (train_rows["target"].nunique() == 2)
        assert tuple(model["features"]) == FEATURES
        if model["fitted"]:
            reference = ReferenceLogisticRegression(train_rows)
            assert [model["intercept"], *model["weights"]] == pytest.approx(
                reference.coefficients, rel=1e-5
            )
            assert model["test_accuracy"] == pytest.approx(
                reference.accuracy(test_rows)
            )
        else:
            assert model[["weights", "intercept", "test_accuracy"]].isna().all()


def test_walk_forward_has_no_lookahead_bias(spark, odd_dir, rows):
    folds = as_pandas(training.walk_forward_validation(spark, odd_dir), "fold")
    fold_ids = 5 * rows.index // len(rows)
    assert folds.index.tolist() == [1, 2, 3, 4]
    for fold, result in folds.iterrows():
        train_rows = rows[fold_ids < fold]
        test_rows = rows[fold_ids == fold]
        reference = ReferenceLogisticRegression(train_rows)
        expected = [
            len(train_rows),
            len(test_rows),
            reference.log_loss(train_rows),
            reference.log_loss(test_rows),
            reference.accuracy(test_rows),
        ]
        assert result.tolist() == pytest.approx(expected)


def test_walk_forward_returns_null_metrics_for_single_class_folds(spark, falling_dir):
    folds = as_tuples(training.walk_forward_validation(spark, falling_dir))
    assert folds == [(fold, 5 * fold, 5, None, None, None) for fold in range(1, 5)]


def test_tuning_saves_model_with_lowest_test_loss(spark, odd_dir, rows, tmp_path):
    results = as_pandas(
        experiments.tune_penalty(
            read_table(spark, odd_dir, "price_bars"), str(tmp_path)
        ),
        "c_exponent",
    )
    train_rows, test_rows = split_by_time(rows)
    references = {
        exponent: ReferenceLogisticRegression(train_rows, penalty=10.0**-exponent)
        for exponent in (-8, -6, -4, -2, 0)
    }
    assert results["objective"].tolist() == pytest.approx(
        [fit.minimum / len(train_rows) for fit in references.values()]
    )
    assert results["test_log_loss"].tolist() == pytest.approx(
        [fit.log_loss(test_rows) for fit in references.values()]
    )
    (best_exponent,) = results.index[results["best"]]
    assert best_exponent == results["test_log_loss"].idxmin()
    assert ModelStore(spark, str(tmp_path)).current().coefficients == pytest.approx(
        references[best_exponent].coefficients
    )


def test_feature_sets_are_compared_on_the_same_rows(spark, odd_dir, rows):
    results = as_pandas(training.compare_feature_recipes(spark, odd_dir), "recipe")
    train_rows, test_rows = split_by_time(rows.dropna(subset="momentum_ratio"))
    feature_sets = {
        "difference": ["sma_5", "sma_20", "momentum_5", "volume_sma_20"],
        "ratio": ["sma_5", "sma_20", "momentum_ratio", "volume_sma_20"],
        "no_momentum": ["sma_5", "sma_20", "volume_sma_20"],
        "no_volume": ["sma_5", "sma_20", "momentum_5"],
        "momentum_only": ["momentum_5"],
    }
    assert set(results.index) == set(feature_sets)
    for name, features in feature_sets.items():
        reference = ReferenceLogisticRegression(train_rows, features)
        expected = [
            len(train_rows),
            reference.minimum / len(train_rows),
            reference.log_loss(test_rows),
        ]
        assert results.loc[name].tolist() == pytest.approx(expected)


def test_better_challenger_is_promoted_once(spark, odd_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    bars_df = read_table(spark, odd_dir, "price_bars")
    store.publish(DirectionModel(5.0, ()))
    candidates = as_pandas(train.retrain_and_promote(bars_df, store), "contender")

    serving_rows = brute_force.with_features(
        brute_force.read_bars(odd_dir), full=False, ratio=True
    ).dropna(subset="price")
    train_rows, test_rows = split_by_time(serving_rows)
    losses = [
        ReferenceLogisticRegression(train_rows).log_loss(test_rows),
        (np.logaddexp(0, 5) - 5 * test_rows["target"]).mean(),
    ]
    assert candidates["test_log_loss"].tolist() == pytest.approx(losses)
    assert candidates["chosen"].to_dict() == {"challenger": True, "current": False}

    train.retrain_and_promote(bars_df, store)
    assert sorted(model.model_id for model in store.versions()) == [1, 2]

    test_fit_coefs = ReferenceLogisticRegression(test_rows).coefficients.tolist()
    champion = store.publish(
        DirectionModel(
            test_fit_coefs[0], tuple(zip(store.current().features, test_fit_coefs[1:]))
        )
    )
    assert as_pandas(train.retrain_and_promote(bars_df, store), "contender").loc[
        "current", "chosen"
    ]
    assert store.current() == champion


def test_random_forest_outperforms_logistic_on_nonlinear_data(spark, tmp_path):
    """The price rises after a mid-range average volume and falls after a low or high one."""
    avg_volumes = np.random.default_rng(1).choice([1.0, 2.0, 2.0, 3.0], 1_000).tolist()
    prices, volumes = [1_000.0], [0.0] * 19
    for avg_volume in avg_volumes:
        volumes.append(20 * avg_volume - sum(volumes[-19:]))
        prices.append(prices[-1] + (1 if avg_volume == 2 else -1))
    bars = [
        (day, 1, FIRST_DAY + day * DAY, *[price] * 4, volume, 0.0, FIRST_DAY)
        for day, (price, volume) in enumerate(zip(prices, volumes[19:]))
    ]
    write_table(tmp_path, "price_bars", bars)
    forest_dir = str(tmp_path / "forest")
    comparison_df = experiments.compare_with_random_forest(
        read_table(spark, str(tmp_path), "price_bars"), forest_dir
    )
    results = as_pandas(comparison_df, "contender")
    assert (
        results.loc["random_forest", "test_accuracy"]
        > 0.9
        > results.loc["logistic", "test_accuracy"]
    )
    assert results.index[results["best"]].tolist() == ["random_forest"]
    assert results.loc["random_forest", "beats_logistic"]
    assert PipelineModel.load(resolve_run_path(spark, forest_dir)).stages[
        0
    ].getInputCols() == list(FEATURES)


def test_random_forest_fits_all_training_rows_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    bars_df = spark.range(4_000).selectExpr(
        "id AS bar_id",
        "id % 10 AS series_id",
        "timestamp_seconds(id DIV 10 * 86400) AS bar_ts",
        "double(100 + id % 7) AS price",
        "double(id % 11) AS volume",
    )
    partition_sizes = []
    original_fit = RandomForestClassifier.fit

    def record_sizes_and_fit(classifier, train_df):
        partition_sizes.extend(
            size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(classifier, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", record_sizes_and_fit)
    monkeypatch.setattr(experiments, "_FOREST_ROWS_PER_TASK", 300)
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    comparison_df = experiments.compare_with_random_forest(
        bars_df, str(tmp_path), n_trees=2, max_depth=2
    )

    n_train = (4_000 - 10 * 19) * 4 // 5
    assert sum(partition_sizes) == comparison_df.first().n_train == n_train
    assert max(partition_sizes) <= 300
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


@pytest.mark.parametrize(
    ("plan", "n_contenders", "winner"),
    [
        (training.tune_regularization, 5, "best"),
        (training.train_nonlinear_challenger, 3, "best"),
        (training.retrain_and_promote, 2, "chosen"),
    ],
)
def test_selects_model_with_lowest_test_loss_on_sample_data(
    spark, sample_dir, plan, n_contenders, winner
):
    flags_by_loss = as_tuples(
        plan(spark, sample_dir).orderBy("test_log_loss").select(winner)
    )
    assert flags_by_loss == [(True,)] + [(False,)] * (n_contenders - 1)


def test_per_series_training_returns_no_models_for_empty_input(spark, empty_dir):
    assert training.train_per_series_models(spark, empty_dir).isEmpty()


def test_calibration_is_fitted_per_deployment(spark, odd_dir):
    calibrations = as_pandas(
        evaluation.recalibrate_probabilities(spark, odd_dir), "deployment"
    )
    labelled_predictions = run_sql(
        odd_dir, f"WITH {evaluation_sql.OUTCOMES} FROM chances"
    ).to_pandas()
    assert set(calibrations.index) == set(labelled_predictions["deployment"])
    for deployment, group in labelled_predictions.groupby("deployment"):
        probability = group["probability_1"].clip(0.001, 0.999)
        uncalibrated_loss = -np.log(
            probability.where(group["target"] == 1, 1 - probability)
        ).mean()
        expected = [len(group), np.nan, np.nan, uncalibrated_loss, np.nan]
        if group["target"].nunique() == 2:
            logit_rows = group.assign(stated=np.log(probability / (1 - probability)))
            reference = ReferenceLogisticRegression(logit_rows, ["stated"])
            expected = [
                len(group),
                *reference.coefficients[::-1],
                uncalibrated_loss,
                reference.log_loss(logit_rows),
            ]
        assert calibrations.loc[deployment].tolist() == pytest.approx(
            expected, nan_ok=True
        )


def test_single_class_input_raises_and_saves_no_model(spark, falling_dir, tmp_path):
    with pytest.raises(TrainingError, match="both classes"):
        train.train(
            spark, table_path(falling_dir, "price_bars"), str(tmp_path / "models")
        )
    assert not (tmp_path / "models").exists()


@pytest.mark.parametrize(
    "plan", [training.train_direction_model, training.train_fallback_model]
)
def test_empty_input_raises(spark, empty_dir, plan):
    with pytest.raises(TrainingError):
        plan(spark, empty_dir)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="price bars not found"):
        train.train(spark, str(tmp_path / "nowhere"), str(tmp_path / "models"))
