"""Test model fitting, scoring, storage and evaluation."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from barflow.errors import MissingModelError
from barflow.models.direction import DirectionModel
from barflow.models.logistic import FitSpec, fit_per_group, try_fit_all
from barflow.models.metrics import classification_report
from barflow.models.newton import fit_arrays
from barflow.models.store import ModelStore
from barflow.sources.scratch import materialize
from barflow.sources.tables import create_summary_df
from tests.brute_force import ReferenceLogisticRegression
from tests.comparing import as_pandas, as_tuples

SCORED_BAR_SCHEMA = "price double, earlier_price double, sma_5 double, sma_20 double, volume_sma_20 double"


def generate_training_data(
    seed: int, n_rows: int, signal: float = 1.0, offset: float = 0.0
) -> pd.DataFrame:
    """Generate labelled rows with two nearly collinear features around `offset`, plus large, constant and zero ones."""
    rng = np.random.default_rng(seed)
    predictor, noise, volume = rng.normal(size=(3, n_rows))
    target = (signal * predictor + rng.logistic(size=n_rows) > 0.3).astype(int)
    features = {
        "a": offset + predictor,
        "b": offset + predictor + noise / 100,
        "huge": 1e8 + 1e7 * volume,
    }
    return pd.DataFrame(
        {**features, "constant": offset + 0.1, "zero": 0.0, "target": target}
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.integers(0, 1_000),
    st.integers(2, 300),
    st.sampled_from([0, 1, 1_000]),
    st.sampled_from([0, 5e3, 1e6]),
)
def test_newton_converges_regardless_of_feature_scale(seed, n_rows, signal, offset):
    train_pdf = generate_training_data(seed, n_rows, signal, offset)
    assume(train_pdf["target"].nunique() == 2)
    features = train_pdf.drop(columns="target")
    fit = fit_arrays(features.to_numpy(), train_pdf["target"].to_numpy(), penalty=1.0)

    reference = ReferenceLogisticRegression(train_pdf, features.columns)
    reference.coefficients = np.array([fit.intercept, *fit.weights])
    assert reference.objective(train_pdf) == pytest.approx(
        fit.objective, rel=1e-8, abs=1e-8
    )
    assert fit.objective <= reference.minimum * (1 + 1e-8) + 1e-8
    assert fit.weights[-1] == 0


def test_distributed_fit_matches_mllib(spark):
    train_df = spark.createDataFrame(generate_training_data(1, 500))
    specs = [
        FitSpec(["a", "zero"]),
        FitSpec(["a"], rows="target = 1"),
        FitSpec(["a"], rows="false"),
    ]
    fit, single_class_fit, empty_fit = try_fit_all(train_df, specs)
    assert single_class_fit is None and empty_fit is None

    assembled_df = VectorAssembler(
        inputCols=["a", "zero"], outputCol="features"
    ).transform(train_df)
    mllib = LogisticRegression(
        labelCol="target", regParam=1 / 500, standardization=False, tol=1e-12
    ).fit(assembled_df)
    assert [fit.intercept, *fit.weights] == pytest.approx(
        [mllib.intercept, *mllib.coefficients], abs=1e-6
    )


@pytest.mark.usefixtures("at_scale")
def test_fits_many_large_groups_without_collecting_to_driver(spark, monkeypatch):
    groups = [
        generate_training_data(seed, 150)[["a", "target"]].assign(series=seed)
        for seed in range(200)
    ]
    monkeypatch.setattr("barflow.models.logistic.MAX_ROWS_IN_TASK", 100)
    train_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(groups), preserve_index=False)
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow"):
            patch.setattr(type(train_df), action, pytest.fail)
        fits = fit_per_group(materialize(train_df), "series", ["a"])
    fits = as_pandas(fits, "series")
    assert len(fits) == len(groups)
    for series in range(0, len(groups), 10):
        fit = fits.loc[series]
        assert [fit["intercept"], *fit["weights"]] == pytest.approx(
            ReferenceLogisticRegression(groups[series], ["a"]).coefficients
        )


@pytest.mark.parametrize(
    ("model", "log_odds"),
    [
        (DirectionModel(0.0, ()), 0),
        (DirectionModel(-1.0, (("SMA_20", 0.5), ("SMA_5", 0.25))), 2),
        (
            DirectionModel(
                1.0,
                (
                    ("sma_5", 9.0),
                    ("Volume_SMA_20", 9.0),
                    ("SMA_5", None),
                    ("SMA_20", math.inf),
                ),
            ),
            1,
        ),
        (DirectionModel(0.0, (("Momentum_5", -0.01),), "ratio"), -1.2),
        (DirectionModel(0.0, (("Momentum_5", -0.01),), "difference"), -0.02),
        (DirectionModel(0.0, (("SMA_5", -1e6),)), -4e6),
    ],
)
def test_scoring_matches_features_by_name_and_uses_training_momentum_definition(
    spark, model, log_odds
):
    scored_df = model.score(
        create_summary_df(spark, [(12, 10, 4, 4, None)], SCORED_BAR_SCHEMA)
    )
    probability = (1 + math.tanh(log_odds / 2)) / 2
    (scores,) = as_tuples(
        scored_df.select("prediction", "probability_0", "probability_1")
    )
    assert scores == pytest.approx((int(log_odds > 0), 1 - probability, probability))


def test_model_store_is_append_only(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    replica = ModelStore(spark, str(tmp_path / "copy"))
    with pytest.raises(MissingModelError):
        store.current()
    first = DirectionModel(0.5, (("SMA_5", 0.1),))
    second = DirectionModel(0.5, (("SMA_5", 0.1),), "difference")
    assert [store.publish(model).model_id for model in (first, first, second)] == [
        1,
        1,
        2,
    ]
    replica.copy_from(store)
    replica.copy_from(store)
    assert replica.table().count() == 2
    assert replica.current().momentum == "difference"


def test_classification_report_returns_zero_on_zero_division(spark):
    rows = [("never", 0, 0)] * 3 + [("never", 1, 0), ("one class", 1, 1)]
    report = classification_report(
        create_summary_df(spark, rows, "name string, target int, prediction int"),
        ["name"],
    )
    assert {(name, entry): scores for name, entry, *scores in as_tuples(report)} == {
        ("never", "0"): pytest.approx([3 / 4, 1, 6 / 7, 3]),
        ("never", "1"): [0, 0, 0, 1],
        ("never", "accuracy"): [3 / 4, 3 / 4, 3 / 4, 4],
        ("never", "macro avg"): pytest.approx([3 / 8, 1 / 2, 3 / 7, 4]),
        ("never", "weighted avg"): pytest.approx([9 / 16, 3 / 4, 9 / 14, 4]),
        **{
            ("one class", entry): [1, 1, 1, 1]
            for entry in ("1", "accuracy", "macro avg", "weighted avg")
        },
    }
