"""Predict flat prices with robust ridge regression on log price per square metre.

Asking prices are often wrong by a factor of ten or more. These outliers are down-weighted by their
residual from the flat's own prediction, so the model still learns genuinely expensive districts.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.addresses import ADDRESS_FIELDS
from estatelake.functions.buildings import WALLS, year_built
from estatelake.functions.dates import utc_month
from estatelake.models.robust_regression import (
    INTERCEPT,
    FitSpec,
    LinearModel,
    LossConfig,
    fit_linear_models,
    predict_linear_models,
)
from estatelake.operators.features import (
    Lookups,
    address_features,
    priced_flats,
    text_features,
)
from estatelake.scaling.quantiles import aggregate_with_medians
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.small_tables import collect_if_small, local_table

LEAST = sys.float_info.min
GREATEST = sys.float_info.max
TARGET = f"ln(least(price, {GREATEST}D)) - ln_m2"
# SQL expressions for the numeric features. Nulls are treated as 0, and distances over 100 km as
# geocoding errors rather than remote flats.
NUMERIC_TERMS = {
    "ln_m2": f"ln(least(m2, {GREATEST}D))",
    "km": "if(dist_to_center <= 100, dist_to_center, 0)",
    "ln_km": "if(dist_to_center <= 100, log1p(dist_to_center), 0)",
    "is_located": "dist_to_center <= 100",
    "first_floor": "floor = 1",
    "top_floor": "is_max_floor",
    "ln_floors": "log1p(least(max_floor, 200))",
    "in_estate": "is_jk",
    "near_park": "has_park",
    "decades_since_1980": "(year_built - 1980) / 10",
    "has_year": "year_built IS NOT NULL",
    "years_since_2020": "datetime / 31557600 - 50",
}
# Categorical features; each distinct value gets its own term.
LABEL_FIELDS = {
    "okrug": "okrug",
    "district": "district",
    "rooms": "trim(rooms)",
    "walls": f"advanced_home_info['{WALLS}']",
}

DEFAULT_LOSS = LossConfig()
DEFAULT_LOSS_GRID = tuple(
    LossConfig(penalty, threshold)
    for threshold in (0.15, 0.5)
    for penalty in (1.0, 10.0)
)


@dataclass(frozen=True)
class PriceModel:
    """Weights fitted on `train_rows` examples with a median `rubm2` of `typical_rubm2`."""

    train_rows: int
    typical_rubm2: float
    weights: Mapping[str, float]
    rare_weights: DataFrame | None = None

    def priced(
        self, examples: DataFrame, output_col: str = "predicted_price"
    ) -> DataFrame:
        """Add a finite, positive predicted price to each row from `build_price_examples`."""
        return predict_prices(examples, {output_col: self})

    def baseline_price(self) -> Column:
        """Return the baseline prediction: the area times the median price per square metre."""
        return F.expr(f"m2 * {self.typical_rubm2}D")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as `(term, weight)` rows, naming categorical terms `field=value`."""
        metadata = {
            "train_rows": float(self.train_rows),
            "typical_rubm2": self.typical_rubm2,
        }
        records = [
            {"term": term, "weight": w}
            for term, w in {**metadata, **self.weights}.items()
        ]
        table = local_table(spark, records, "term string, weight double").coalesce(1)
        return table if self.rare_weights is None else table.union(self.rare_weights)

    @classmethod
    def from_table(cls, table: DataFrame) -> "PriceModel":
        """Load saved `to_table` output. A large model's categorical weights stay distributed."""
        table = table.select("term", "weight")
        categorical = None
        if (collected := collect_if_small(table)) is None:
            is_category = F.col("term").contains("=")
            collected = table.filter(~is_category).toArrow()
            categorical = table.filter(is_category)
        weights = dict(zip(*collected.to_pydict().values()))
        return cls(
            int(weights.pop("train_rows")),
            weights.pop("typical_rubm2"),
            weights,
            categorical,
        )


def predict_prices(examples: DataFrame, models: Mapping[str, PriceModel]) -> DataFrame:
    """Add a price column per named model in a single pass. See `PriceModel.priced`."""
    linear_models = {
        name: _build_linear_model(model.weights, model.rare_weights)
        for name, model in models.items()
    }
    price_template = f"least(greatest(exp({{}} + ln_m2), {LEAST}D), {GREATEST}D)"
    price_cols = {name: F.expr(price_template.format(name)) for name in models}
    return predict_linear_models(examples, linear_models).withColumns(price_cols)


def fit_models(
    examples: DataFrame, conditions: Sequence[str], losses: Sequence[LossConfig]
) -> dict[str, list[PriceModel]]:
    """Fit one model per loss on the rows matching each SQL condition, skipping empty subsets.

    `examples` is the materialized output of `build_price_examples`.
    """
    if not conditions:
        return {}
    conditions_sql = f"array({', '.join(conditions)})"
    exploded = examples.selectExpr(
        "rubm2", f"posexplode({conditions_sql}) AS (n, meets)"
    )
    summaries = aggregate_with_medians(
        exploded.filter("meets"), ["n"], {"typical": "rubm2"}, "count(*) AS size"
    ).collect()
    specs = [
        FitSpec(
            conditions[i],
            _build_linear_model(
                {INTERCEPT: math.log(min(max(median, LEAST), GREATEST))}
            ),
            loss,
        )
        for i, _, median in summaries
        for loss in losses
    ]
    fitted = (
        (model.weights, model.rare_weights)
        for model in fit_linear_models(examples, TARGET, specs)
    )
    return {
        conditions[i]: [PriceModel(row_count, median, *next(fitted)) for _ in losses]
        for i, row_count, median in summaries
    }


def fit_model(
    examples: DataFrame, loss: LossConfig = DEFAULT_LOSS
) -> PriceModel | None:
    """Fit a model on materialized `build_price_examples` output, or return None if it is empty."""
    return fit_models(examples, ["true"], [loss]).get("true", [None])[0]


def build_price_examples(
    listings: DataFrame, lookups: Lookups, row_id: str = "row_id"
) -> DataFrame:
    """Build model features for the listings that have a price and an area.

    No feature is derived from the price, and listings with missing features are retained.
    """
    base_cols = (row_id, "url", "datetime", "price", "m2", "rubm2")
    feature_cols = (
        "district",
        "rooms",
        "floor",
        "max_floor",
        "is_max_floor",
        "is_jk",
        "has_park",
    )
    flats = text_features(priced_flats(listings)).selectExpr(
        *base_cols, *feature_cols, *ADDRESS_FIELDS
    )
    return (
        address_features(scratch_table(flats, "flats"), lookups)
        .withColumn("year_built", year_built("advanced_home_info"))
        .selectExpr(
            *base_cols,
            *(
                f"coalesce(double({expr}), 0) AS {term}"
                for term, expr in NUMERIC_TERMS.items()
            ),
            *(
                f"coalesce({expr}, '') AS {field}"
                for field, expr in LABEL_FIELDS.items()
            ),
        )
    )


def predict(examples: DataFrame, model: PriceModel) -> DataFrame:
    """Add `predicted_price` and `baseline_price`."""
    return model.priced(examples).withColumn("baseline_price", model.baseline_price())


def median_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `examples` count and the exact median relative errors, grouped by `keys`."""
    errors = predictions.selectExpr(
        *keys,
        "abs(predicted_price - price) / price AS model",
        "abs(baseline_price - price) / price AS baseline",
    )
    medians = {"baseline_error": "baseline", "model_error": "model"}
    return aggregate_with_medians(errors, keys, medians, "count(*) AS examples")


def cross_validate(
    examples: DataFrame,
    trials: Sequence[LossConfig] = DEFAULT_LOSS_GRID,
    folds: int = 3,
) -> DataFrame:
    """Return an out-of-fold prediction for each example and `trial`.

    The result is empty if all examples fall in one fold.
    """
    train_filters = [f"pmod(row_id, {folds}) != {fold}" for fold in range(folds)]
    trial_names = F.lit(
        [f"penalty={loss.penalty}, threshold={loss.threshold}" for loss in trials]
    )
    predictions = [
        _with_predicted_prices(examples.filter(f"NOT {condition}"), models)
        for condition, models in fit_models(examples, train_filters, trials).items()
    ]
    empty_df = examples.limit(0).selectExpr(
        "*", "array(0D) AS prices", "0D AS baseline_price"
    )
    return (
        reduce(DataFrame.union, predictions, empty_df)
        .selectExpr(
            "* EXCEPT (prices)", "posexplode_outer(prices) AS (trial, predicted_price)"
        )
        .withColumns(
            {"settings": trial_names[F.col("trial")], "trial": F.expr("trial + 1")}
        )
    )


def backtest(examples: DataFrame, loss: LossConfig = DEFAULT_LOSS) -> DataFrame:
    """Predict each quarter after the first with a model trained on all earlier quarters."""
    dated = examples.withColumn(
        "quarter_start", F.trunc(utc_month("datetime"), "quarter")
    )
    # Safe to collect: the number of quarters is bounded by the date range.
    quarter_starts = dated.select("quarter_start").distinct().collect()
    quarter_by_filter = {
        f"quarter_start < '{start}'": start for (start,) in quarter_starts
    }
    predictions = [
        predict(
            dated.filter(f"quarter_start = '{quarter_by_filter[train_filter]}'"), model
        ).selectExpr("*", f"{model.train_rows}L AS train_rows")
        for train_filter, [model] in fit_models(
            dated, list(quarter_by_filter), [loss]
        ).items()
    ]
    empty_df = dated.limit(0).selectExpr(
        "*", "0D AS predicted_price", "0D AS baseline_price", "0L AS train_rows"
    )
    return reduce(DataFrame.union, predictions, empty_df)


def _with_predicted_prices(
    examples: DataFrame, models: Sequence[PriceModel]
) -> DataFrame:
    """Add a `prices` array with one prediction per model, and their shared `baseline_price`."""
    price_cols = [f"price_{i}" for i in range(len(models))]
    examples = predict_prices(examples, dict(zip(price_cols, models)))
    output_cols = {
        "prices": F.array(*price_cols),
        "baseline_price": models[0].baseline_price(),
    }
    return examples.withColumns(output_cols).drop(*price_cols)


def _build_linear_model(
    weights: Mapping[str, float], rare_weights: DataFrame | None = None
) -> LinearModel:
    return LinearModel(tuple(NUMERIC_TERMS), tuple(LABEL_FIELDS), weights, rare_weights)
