"""Logistic regression implemented with Spark aggregations.

With four features, one aggregation computes the full gradient and Hessian, and Newton's method converges in four
or five passes. MLlib's quasi-Newton solver reaches the same optimum, but needs dozens of passes because the two
price averages are nearly collinear, and it fits one model at a time. Here any number of models share each pass.
"""

import functools
import itertools
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.errors import TrainingError
from barflow.functions.columns import aliased_columns, nested_literal
from barflow.functions.numbers import log_loss, probability
from barflow.models.newton import FitResult, NewtonSearch, fit_arrays
from barflow.operators.features import FEATURES
from barflow.operators.joins import join_lookup
from barflow.operators.slices import get_rows_per_slice
from barflow.session import collect_aggregates
from barflow.sources.scratch import materialize

MAX_ROWS_IN_TASK = 500_000

_ROWS_PER_BUNDLE = 5_000
_STATE_SCHEMA = "struct<means: array<double>, point: array<double>>"
_FIT_SCHEMA = "intercept double, weights array<double>, n_rows bigint, objective double, log_loss double"


@dataclass(frozen=True)
class FitSpec:
    """A model specification: feature columns, L2 penalty (1 / C) and a SQL predicate selecting the training rows."""

    features: Sequence[str] = FEATURES
    penalty: float = 1.0
    rows: str = "true"

    def log_odds(self, fit: FitResult) -> Column:
        """Return the fitted model's log-odds of a price increase."""
        terms = "".join(
            f" + {weight!r}D * `{name}`"
            for name, weight in zip(self.features, fit.weights, strict=True)
        )
        return F.expr(f"{fit.intercept!r}D{terms}")


def fit_all(df: DataFrame, specs: Sequence[FitSpec]) -> list[FitResult]:
    """Fit a model of `target` for each spec, raising `TrainingError` if any fit fails."""
    fits = try_fit_all(df, specs)
    if None in fits:
        raise TrainingError(
            "cannot fit a model: the training rows must hold both classes and features of sane size"
        )
    return fits


def try_fit_all(df: DataFrame, specs: Sequence[FitSpec]) -> list[FitResult | None]:
    """Fit a model of `target` for each spec in shared passes, returning None for specs whose rows lack a class.

    `df` is scanned several times, so it should be materialized.
    """
    n_features = max(len(spec.features) for spec in specs)

    def build_input_struct(model_index: int, spec: FitSpec) -> str:
        feature_exprs = [f"double(`{name}`)" for name in spec.features] + ["0D"] * (
            n_features - len(spec.features)
        )
        fields = ", ".join(
            f"{expr} AS x{index}" for index, expr in enumerate(feature_exprs)
        )
        return f"struct({model_index} AS key, {spec.rows} AS used, {fields})"

    structs_sql = ", ".join(
        build_input_struct(model_index, spec) for model_index, spec in enumerate(specs)
    )
    stacked = df.selectExpr("target", f"inline(array({structs_sql}))")
    fits = _fit_stacked(
        stacked.where("used"), n_features, [spec.penalty for spec in specs]
    )
    return [
        fit and replace(fit, weights=fit.weights[: len(spec.features)])
        for fit, spec in zip(fits, specs)
    ]


def fit_per_group(
    df: DataFrame, key: str, features: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Fit one model per `key`, which must be non-null, and return a row of `FitResult` fields per successful fit.

    Small groups are each fitted within a single task. Large groups are never collected into one task: they are fitted
    together using distributed aggregations. `df` is scanned several times, so it should be materialized.
    """
    n_features = len(features)
    feature_exprs = (
        f"double(`{name}`) AS x{index}" for index, name in enumerate(features)
    )
    inputs = df.selectExpr(f"`{key}` AS key", "target", *feature_exprs)
    schema = f"key {dict(df.dtypes)[key]}, {_FIT_SCHEMA}"
    n_rows = inputs.count()
    limit = min(MAX_ROWS_IN_TASK, get_rows_per_slice(df.sparkSession, n_rows))

    large_keys = inputs.groupBy("key").count().where(f"count > {limit}")
    if n_rows <= limit or (large_keys := materialize(large_keys)).isEmpty():
        return _fit_in_tasks(
            inputs, n_rows, n_features, penalty, schema
        ).withColumnRenamed("key", key)
    small_groups = (
        join_lookup(inputs, large_keys, ["key"], "left", max_keys=n_rows // limit)
        .where("count IS NULL")
        .drop("count")
    )
    fits = _fit_in_tasks(small_groups, n_rows, n_features, penalty, schema)
    return fits.union(
        _fit_distributed(inputs, large_keys.select("key"), n_features, penalty, schema)
    ).withColumnRenamed("key", key)


def derivative_sums(features: Sequence[str], prob_col: str) -> list[Column]:
    """Build aggregates for the log loss `gradient` and the upper triangle of its `hessian`, intercept first."""
    design = ["1D", *features]
    gradient = ", ".join(f"sum(({prob_col} - target) * {x})" for x in design)
    pairs = itertools.combinations_with_replacement(design, 2)
    hessian = ", ".join(
        f"sum({prob_col} * (1 - {prob_col}) * {x} * {y})" for x, y in pairs
    )
    return aliased_columns(gradient=f"array({gradient})", hessian=f"array({hessian})")


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from a flattened upper triangle, such as the `hessian` from `derivative_sums`."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _fit_distributed(
    inputs: DataFrame, keys: DataFrame, n_features: int, penalty: float, schema: str
) -> DataFrame:
    """Fit the groups in `keys`, storing solver state in a DataFrame and running Newton updates on the executors."""
    state_schema = f"{schema}, search binary, state {_STATE_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(state_schema))

    def update_solver(row: dict[str, Any]) -> dict[str, Any]:
        solver = NewtonSearch(n_features, penalty)
        if "search" in row:
            vars(solver).update(pickle.loads(row["search"]))
            solver.update(
                row["loss"],
                np.array(row["gradient"]),
                build_symmetric_matrix(row["hessian"], n_features + 1),
            )
        if solver.done:
            return {"key": row["key"], **(vars(solver.fit) if solver.fit else {})}
        return {
            "key": row["key"],
            "search": pickle.dumps(vars(solver)),
            "state": _get_search_state(solver),
        }

    def update_solvers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(
                list(map(update_solver, batch.to_pylist())), arrow_schema
            )
            for batch in batches
        )

    iterations = [materialize(keys.mapInArrow(update_solvers, state_schema))]
    while n_active := (active := iterations[-1].where("search IS NOT NULL")).count():
        sums = _aggregate_loss_derivatives(
            join_lookup(
                inputs, active.select("key", "state"), ["key"], max_keys=n_active
            ),
            n_features,
        )
        updated = sums.join(active.select("key", "search"), "key").mapInArrow(
            update_solvers, state_schema
        )
        iterations.append(materialize(updated))
    return (
        functools.reduce(DataFrame.union, iterations)
        .where("weights IS NOT NULL")
        .drop("search", "state")
    )


def _fit_in_tasks(
    inputs: DataFrame, n_rows: int, n_features: int, penalty: float, schema: str
) -> DataFrame:
    """Fit one model per key on (key, x0, x1, ..., target) rows, bucketing keys to amortise Python call overhead."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("key")
        keys = bucket["key"].to_numpy()
        target = bucket["target"].to_numpy()
        features = np.column_stack(
            [bucket[f"x{index}"].to_numpy() for index in range(n_features)]
        )
        bounds = itertools.pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        )
        fits = (
            (keys[start], fit_arrays(features[start:end], target[start:end], penalty))
            for start, end in bounds
        )
        return pa.Table.from_pylist(
            [{"key": key, **vars(fit)} for key, fit in fits if fit], arrow_schema
        )

    bucketed = inputs.selectExpr(
        "*", f"pmod(xxhash64(key), {n_rows // _ROWS_PER_BUNDLE + 1}) AS bundle"
    )
    return bucketed.groupBy("bundle").applyInArrow(fit_bucket, schema)


def _fit_stacked(
    stacked: DataFrame, n_features: int, penalties: Sequence[float]
) -> list[FitResult | None]:
    """Fit (key, x0, x1, ..., target) rows, where `key` indexes `penalties`. Each pass collects one row per model."""
    solvers = [NewtonSearch(n_features, penalty) for penalty in penalties]
    active_keys = set(range(len(solvers)))
    while active_keys:
        states = [
            _get_search_state(solver) if key in active_keys else None
            for key, solver in enumerate(solvers)
        ]
        # A single nested literal keeps the coefficients out of the generated code, so it is compiled only once.
        state = get(nested_literal(states, f"array<{_STATE_SCHEMA}>"), "key")
        results = collect_aggregates(
            _aggregate_loss_derivatives(
                stacked.withColumn("state", state).where("state IS NOT NULL"),
                n_features,
            )
        )
        for key, loss, gradient, hessian in results:
            solvers[key].update(
                loss,
                np.array(gradient),
                build_symmetric_matrix(hessian, n_features + 1),
            )
        active_keys = {result.key for result in results if not solvers[result.key].done}
    return [solver.fit for solver in solvers]


def _get_search_state(solver: NewtonSearch) -> dict[str, list[float]]:
    return {"means": solver.means.tolist(), "point": solver.point.tolist()}


def _aggregate_loss_derivatives(df: DataFrame, n_features: int) -> DataFrame:
    """Sum the loss, gradient and Hessian per key, evaluated at the coefficients in the `state` column."""
    features = [f"x{index}" for index in range(n_features)]
    centred = [f"{x} - state.means[{index}] AS {x}" for index, x in enumerate(features)]
    log_odds = "point[0]" + "".join(
        f" + point[{index + 1}] * {x}" for index, x in enumerate(features)
    )
    return (
        df.selectExpr("key", "target", "state.point", *centred)
        .selectExpr("*", f"{log_odds} AS z")
        .select("*", probability("z").alias("chance"))
        .groupBy("key")
        .agg(F.sum(log_loss("z")).alias("loss"), *derivative_sums(features, "chance"))
    )
