"""Ridge regression with Huber loss, on numeric features and categorical labels of any cardinality.

Rows with large residuals are down-weighted rather than dropped. Models are fitted by iteratively
reweighted least squares (IRLS). In each iteration, tasks aggregate the non-zero entries of the
normal equations (roughly one per label and numeric term) and the sparse system is solved. Multiple
models can share each pass over the data.

Only the most frequent labels enter that system, which bounds driver memory. The remaining weights
stay in a DataFrame, and the two sets are updated alternately to minimize the same loss.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.names import unused_name
from estatelake.models.rare_labels import (
    most_frequent_terms,
    update_weights,
    term_array_sql,
    with_weight_sums,
)
from estatelake.operators.unions import union_batches
from estatelake.scaling.scratch import scratch_table

INTERCEPT = "intercept"
# Maximum labels solved for on the driver. Each system has fewer than half this squared in entries.
MAX_COMMON_LABELS = 1_000
# Sentinel term for the target, marking entries on the right-hand side of the normal equations.
TARGET = ""
SOLVER_TOLERANCE = 1e-13


class LossConfig(NamedTuple):
    """Loss function parameters and convergence tolerance."""

    # L2 penalty: shrinks each weight towards 0 with about the influence of this many rows.
    penalty: float = 1.0
    # Huber threshold: larger residuals are penalized linearly rather than quadratically.
    threshold: float = 0.15
    # Iteration stops when no weight changes by more than this.
    tolerance: float = 0.02


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights for `intercept`, non-null double columns and `column=value` labels.

    Labels beyond the limit for `weights` are in the materialized table `rare_weights(term, weight)`.
    """

    numbers: tuple[str, ...]
    labels: tuple[str, ...]
    weights: Mapping[str, float]
    rare_weights: DataFrame | None = None

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Terms without a weight contribute 0."""
        return predict_linear_models(rows, {output_col: self})

    def common_part(self) -> Column:
        """Return the partial prediction from the terms in `weights`, excluding rare labels."""
        serializable_model = replace(self, rare_weights=None)

        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(
                _DesignMatrix(
                    pa.RecordBatch.from_struct_array(rows), serializable_model
                ).predict(serializable_model)
            )

        return F.arrow_udf(predict, "double")(F.struct(*self.numbers, *self.labels))


class FitSpec(NamedTuple):
    """A model to fit on rows matching the SQL `condition`, initialized from `start.weights`."""

    condition: str
    start: LinearModel
    loss: LossConfig


def predict_linear_models(
    rows: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add named predictions for models with the same terms, using one join and one Python step."""
    predictions, weight_tables = {}, {}
    for name, model in models.items():
        predictions[name] = model.common_part()
        if model.rare_weights is not None:
            rare_col = unused_name(
                f"rare_{len(weight_tables)}", [*rows.columns, *models]
            )
            predictions[name] += F.col(rare_col)
            weight_tables[rare_col] = model.rare_weights.toDF("term", rare_col)
    if weight_tables:
        labels = next(iter(models.values())).labels
        rows = with_weight_sums(rows, labels, union_batches(*weight_tables.values()))
    return rows.withColumns(predictions).drop(*weight_tables)


def fit_linear_models(
    rows: DataFrame, target: str, specs: Sequence[FitSpec]
) -> list[LinearModel]:
    """Fit models with the same terms to the SQL expression `target`. `rows` must be materialized.

    Each fit converges by its own tolerance, independently of the other fits and their targets.
    """
    if not specs:
        return []
    models, pending = [spec.start for spec in specs], {
        n: spec.loss for n, spec in enumerate(specs)
    }
    mask_exprs = [
        f"coalesce({spec.condition}, false) AS in_{n}" for n, spec in enumerate(specs)
    ]
    rows = rows.selectExpr(
        *models[0].numbers, *models[0].labels, f"{target} AS target", *mask_exprs
    )
    rare_fitter = _RareLabelFitter(rows, models[0].labels, len(specs))
    while pending:
        active_models = {n: (models[n], loss.threshold) for n, loss in pending.items()}
        fit_cols = [f"fit_{n}" for n in pending]
        schema = ", ".join(
            ["a string", "b string", *(f"{name} double" for name in fit_cols)]
        )
        entries = (
            rare_fitter.rows.mapInArrow(
                partial(_accumulate_normal_equations, models=active_models), schema
            )
            .groupBy("a", "b")
            .agg(*(F.sum(name).alias(name) for name in fit_cols))
            .toArrow()
        )
        unconverged = set()
        for n, loss in pending.items():
            system = pa.table(
                {"a": entries["a"], "b": entries["b"], "total": entries[f"fit_{n}"]}
            )
            weights = _solve_normal_equations(
                system.filter(pc.not_equal(system["total"], 0)), loss.penalty
            )
            changes = (
                abs(w - models[n].weights.get(term, 0)) for term, w in weights.items()
            )
            if any(change > loss.tolerance for change in changes):
                unconverged.add(n)
            models[n] = replace(models[n], weights=weights)
        unconverged |= rare_fitter.improve(models, pending)
        pending = {n: pending[n] for n in sorted(unconverged)}
    return [
        replace(model, rare_weights=rare_fitter.weights_of(n))
        for n, model in enumerate(models)
    ]


class _RareLabelFitter:
    """Fits rare-label weights for several models; a no-op if there are no rare labels.

    In `self.rows`, rare labels are null and `rare_<n>` holds their contribution to fit n. Rows with
    rare labels are materialized separately, since only they change between iterations.
    """

    def __init__(self, rows: DataFrame, labels: Sequence[str], num_fits: int):
        self._labels, self._weights = labels, None
        zeros = {f"rare_{n}": F.lit(0.0) for n in range(num_fits)}
        self.rows = rows.withColumns(zeros)
        common_terms = most_frequent_terms(rows, labels, MAX_COMMON_LABELS + 1)
        if len(common_terms) > MAX_COMMON_LABELS:
            rare_terms = F.filter(
                F.expr(term_array_sql(labels)),
                lambda term: ~term.isin(common_terms[:-1]),
            )
            annotated = rows.withColumn("rare_terms", rare_terms)
            common_rows = annotated.filter("size(rare_terms) = 0").drop("rare_terms")
            self._plain = scratch_table(common_rows, "common-rows").withColumns(zeros)
            self._given = scratch_table(
                annotated.filter("size(rare_terms) > 0"), "rare-rows"
            )
            terms = self._given.selectExpr("explode(rare_terms) AS term").distinct()
            self._weights = terms.withColumns(zeros)
            self._set_rare_rows(self._masked(self._given.withColumns(zeros)))

    def improve(
        self, models: Sequence[LinearModel], losses: Mapping[int, LossConfig]
    ) -> set[int]:
        """Run one weight update for the fits in `losses` and return the unconverged fit indices."""
        if self._weights is None:
            return set()
        residuals, sample_weights = {}, {}
        for n, loss in losses.items():
            residual_col = f"rare_{n}_residual"
            threshold = f"{loss.threshold}D"
            weight_sql = f"if(in_{n}, {threshold} / greatest(abs({residual_col}), {threshold}), 0)"
            residuals[residual_col] = (
                F.expr(f"target - rare_{n}") - models[n].common_part()
            )
            sample_weights[f"rare_{n}_trust"] = F.expr(weight_sql)
        rows = self._rare_rows.withColumns(residuals).withColumns(sample_weights)
        penalties = {f"rare_{n}": loss.penalty for n, loss in losses.items()}
        self._weights, max_changes = update_weights(rows, self._weights, penalties)
        with_sums = with_weight_sums(self._given, self._labels, self._weights)
        self._set_rare_rows(scratch_table(self._masked(with_sums), "rare-sums"))
        return {
            n for n, loss in losses.items() if max_changes[f"rare_{n}"] > loss.tolerance
        }

    def weights_of(self, fit_index: int) -> DataFrame | None:
        """Return the `rare_weights` table for one fit, or None if there are no rare labels."""
        if self._weights is None:
            return None
        return self._weights.selectExpr("term", f"rare_{fit_index} AS weight").filter(
            "weight != 0"
        )

    def _set_rare_rows(self, rows: DataFrame) -> None:
        self._rare_rows, self.rows = rows, self._plain.unionByName(
            rows.drop("rare_terms")
        )

    def _masked(self, rows: DataFrame) -> DataFrame:
        mask_sql = "if(array_contains(rare_terms, '{0}=' || {0}), NULL, {0})"
        return rows.withColumns(
            {label: F.expr(mask_sql.format(label)) for label in self._labels}
        )


class _DesignMatrix:
    """A batch's design matrix: dense numeric features and dictionary-encoded, nullable labels."""

    def __init__(self, batch: pa.RecordBatch, model: LinearModel):
        self.terms = [INTERCEPT, *model.numbers]
        self.dense = np.array(
            [np.ones(len(batch)), *(batch[n].to_numpy() for n in model.numbers)]
        )
        self.codes = np.zeros((len(model.labels), len(batch)), np.int64)
        for codes, column in zip(self.codes, model.labels):
            encoded = batch[column].dictionary_encode(null_encoding="encode")
            codes[:] = encoded.indices.to_numpy() + len(self.terms)
            values = encoded.dictionary.to_pylist()
            self.terms += [
                None if value is None else f"{column}={value}" for value in values
            ]

    def predict(self, model: LinearModel) -> np.ndarray:
        weights = np.array([model.weights.get(term, 0.0) for term in self.terms])
        return weights[: len(self.dense)] @ self.dense + weights[self.codes].sum(axis=0)

    def cells(self, target: np.ndarray, sample_weights: np.ndarray) -> Iterator[tuple]:
        """Yield `(a, b, sum)` arrays for one triangle of the normal equations; term -1 is the target."""
        values = np.vstack([self.dense, target])
        value_terms = np.append(np.arange(len(self.dense)), -1)
        weighted = values * sample_weights
        a, b = np.triu_indices(len(self.dense), m=len(values))
        yield a, value_terms[b], (weighted @ values.T)[a, b]
        for terms, term_indices in self._labels:
            sums = np.concatenate(
                [np.bincount(term_indices, column) for column in weighted]
            )
            yield np.tile(terms, len(values)), np.repeat(value_terms, len(terms)), sums
        for pairs, pair_indices in self._label_pairs:
            yield *np.divmod(pairs, len(self.terms)), np.bincount(
                pair_indices, sample_weights
            )

    @cached_property
    def _labels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [np.unique(codes, return_inverse=True) for codes in self.codes]

    @cached_property
    def _label_pairs(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            np.unique(first * len(self.terms) + second, return_inverse=True)
            for first, second in itertools.combinations_with_replacement(self.codes, 2)
        ]


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], models: Mapping[int, tuple[LinearModel, float]]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's normal equation entries: shared coordinates and one sum column per fit."""
    for batch in batches:
        design = _DesignMatrix(batch, next(iter(models.values()))[0])
        term_names = pa.array([*design.terms, TARGET])
        partial_sums = {}
        for fit_index, (model, threshold) in models.items():
            target = batch["target"].to_numpy() - batch[f"rare_{fit_index}"].to_numpy()
            residuals = np.maximum(np.abs(target - design.predict(model)), threshold)
            train_mask = batch[f"in_{fit_index}"].to_numpy(zero_copy_only=False)
            entries = design.cells(target, train_mask * threshold / residuals)
            a, b, partial_sums[f"fit_{fit_index}"] = map(np.concatenate, zip(*entries))
        terms = {"a": term_names.take(a), "b": term_names.take(b % len(term_names))}
        yield pa.record_batch(terms | partial_sums).drop_null()


def _solve_normal_equations(entries: pa.Table, penalty: float) -> dict[str, float]:
    """Solve the regularized normal equations by conjugate gradient with a Jacobi preconditioner."""
    entries = entries.sort_by([("a", "ascending"), ("b", "ascending")])
    terms = entries["a"].unique()
    a, b = (
        pc.index_in(entries[column], terms).fill_null(-1).to_numpy() for column in "ab"
    )
    total = entries["total"].to_numpy()

    def sum_by_term(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(terms))

    is_penalized = pc.not_equal(terms, INTERCEPT).to_numpy(zero_copy_only=False)
    diagonal = sum_by_term(a, total * (a == b)) + penalty * is_penalized
    residual = sum_by_term(a, total * (b < 0))
    off_diagonal = (a != b) & (b >= 0)
    a = a[off_diagonal]
    b = b[off_diagonal]
    total = total[off_diagonal]

    weights = np.zeros(len(terms))
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > SOLVER_TOLERANCE**2 * initial_error:
        matvec = diagonal * direction
        matvec += sum_by_term(a, total * direction[b]) + sum_by_term(
            b, total * direction[a]
        )
        step = error / (direction @ matvec)
        weights = weights + step * direction
        residual = residual - step * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return dict(zip(terms.to_pylist(), weights.tolist()))
