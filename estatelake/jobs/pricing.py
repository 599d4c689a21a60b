"""Training, evaluation and scoring jobs for the price model.

A job's path holds all `model` versions, the `served` version, the evaluation `predictions`, and
the `errors`. If there are no training examples with both a price and an area, the job returns
no rows and writes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from estatelake.models.price import (
    DEFAULT_LOSS,
    DEFAULT_LOSS_GRID,
    PriceModel,
    backtest,
    cross_validate,
    fit_model,
    median_errors,
    predict,
    build_price_examples,
    predict_prices,
)
from estatelake.models.robust_regression import LossConfig
from estatelake.operators.features import Lookups
from estatelake.operators.versions import (
    current_listings,
    earliest_listings,
    find_new_keys,
)
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.small_tables import empty_table, local_table
from estatelake.sources.batches import BatchTable, replace_table

IS_HOLDOUT = "pmod(row_id, 5) = 0"
# Compare versions on a holdout split by URL hash, so adverts stay held out when their row changes.
IS_STABLE_HOLDOUT = "left(md5(url), 1) IN ('0', '1', '2')"
PREDICTION_COLUMNS = ("url", "price", "predicted_price", "baseline_price")
HOLDOUT_PRICES_SCHEMA = (
    "url string, price double, predicted_price double, baseline_price double"
)
PRICE_COMPARISON_SCHEMA = (
    "row_id bigint, url string, price double, old_prediction double, new_prediction double,"
    " train_rows bigint, served_version int"
)
SCORES_SCHEMA = "url string, card_id bigint, price double, predicted_price double, is_anomaly boolean"
TRIAL_RESULTS_SCHEMA = (
    "trial int, settings string, examples bigint, cv_error double, chosen boolean"
)


class ModelStore:
    """Stores model versions under `path`, numbered from 1, and tracks which one is served."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = BatchTable(
            spark, f"{path}/model", "term string, weight double"
        )
        self._choices = BatchTable(spark, f"{path}/served", "version int")

    def save(self, model: PriceModel, serve: bool = True) -> int:
        """Save `model` as the next version and return its version number."""
        version = self._versions.append(model.to_table(self._spark)) + 1
        if serve:
            self.serve(version)
        return version

    def load(self, version: int) -> PriceModel:
        """Load a saved model version."""
        return PriceModel.from_table(self._versions.read_batch(version - 1))

    def serve(self, version: int) -> None:
        """Promote `version` for use in subsequent scoring."""
        self._choices.append(
            local_table(self._spark, [{"version": version}], "version int")
        )

    def served_version(self) -> int | None:
        """Return the version used for scoring, or None if no model is served."""
        latest_row = self._choices.read(self._choices.batches()[-1:]).first()
        return latest_row.version if latest_row else None


def train_price_model(
    history: DataFrame, lookups: Lookups, path: str, loss: LossConfig = DEFAULT_LOSS
) -> int | None:
    """Fit a model on all current adverts, save and serve it, and return its version."""
    model = fit_model(_materialize_examples(current_listings(history), lookups), loss)
    return model and ModelStore(history.sparkSession, path).save(model)


def update_price_model(
    history: DataFrame, lookups: Lookups, path: str, loss: LossConfig = DEFAULT_LOSS
) -> DataFrame:
    """Fit and save a model with 20% of adverts held out, and return the holdout predictions."""
    examples = _materialize_examples(current_listings(history), lookups)
    if (model := fit_model(examples.filter(f"NOT {IS_HOLDOUT}"), loss)) is None:
        return empty_table(history.sparkSession, HOLDOUT_PRICES_SCHEMA)
    ModelStore(history.sparkSession, path).save(model)
    holdout_predictions = predict(examples.filter(IS_HOLDOUT), model).select(
        *PREDICTION_COLUMNS
    )
    predictions = replace_table(holdout_predictions, f"{path}/predictions")
    errors = median_errors(predictions.selectExpr("'held_out' AS part", "*"), ["part"])
    replace_table(errors, f"{path}/errors")
    return predictions


def retrain_price_model(
    history: DataFrame, lookups: Lookups, path: str, loss: LossConfig = DEFAULT_LOSS
) -> DataFrame:
    """Fit and save a new version, and promote it unless the served version has a lower error.

    Versions trained here exclude the stable holdout set used for comparison. Returns both models'
    holdout predictions. The first version is served immediately and returns an empty result.
    """
    store = ModelStore(history.sparkSession, path)
    examples = _materialize_examples(current_listings(history), lookups)
    model = fit_model(examples.filter(f"NOT {IS_STABLE_HOLDOUT}"), loss)
    old_version = store.served_version()
    new_version = model and store.save(model, serve=old_version is None)
    if old_version is None or new_version is None:
        return empty_table(history.sparkSession, PRICE_COMPARISON_SCHEMA)

    models = {
        "old_prediction": store.load(old_version),
        "predicted_price": store.load(new_version),
    }
    comparison = (
        predict_prices(examples.filter(IS_STABLE_HOLDOUT), models)
        .withColumn("baseline_price", models["predicted_price"].baseline_price())
        .select("row_id", *PREDICTION_COLUMNS, "old_prediction")
    )
    predictions = replace_table(
        comparison.withColumnRenamed("predicted_price", "new_prediction"),
        f"{path}/predictions",
    )
    unpivot_expr = f"stack(2, {old_version}, old_prediction, {new_version}, new_prediction) AS (version, predicted_price)"
    metrics = median_errors(predictions.selectExpr("*", unpivot_expr), ["version"])
    errors = dict(
        replace_table(metrics, f"{path}/errors")
        .select("version", "model_error")
        .collect()
    )
    served_version = (
        old_version
        if errors and errors[old_version] < errors[new_version]
        else new_version
    )
    store.serve(served_version)
    return predictions.drop("baseline_price").selectExpr(
        "*", f"{model.train_rows}L AS train_rows", f"{served_version} AS served_version"
    )


def score_new_listings(
    listings: DataFrame,
    history: DataFrame,
    lookups: Lookups,
    path: str,
    anomaly_factor: float = 2.0,
) -> DataFrame:
    """Score the latest card of each advert not in `history`, using the model served at `path`.

    Results are written to `scores`. `is_anomaly` flags asking prices that differ from the
    prediction by more than a factor of `anomaly_factor` in either direction.
    """
    store = ModelStore(listings.sparkSession, path)
    if (version := store.served_version()) is None:
        raise FileNotFoundError(f"No price model has been stored at {path}")
    latest = first_per_key(listings, ["url"], "seen_at DESC, card_id DESC")
    new_listings = latest.join(
        find_new_keys(listings, history, ["url"]), "url", "left_semi"
    )
    examples = _materialize_examples(new_listings, lookups, "card_id")
    bounds = (
        f"predicted_price / {anomaly_factor}D AND predicted_price * {anomaly_factor}D"
    )
    scores = predict(examples, store.load(version)).selectExpr(
        "url",
        "card_id",
        "price",
        "predicted_price",
        f"price NOT BETWEEN {bounds} AS is_anomaly",
    )
    return replace_table(scores, f"{path}/scores")


def backtest_price_model(
    history: DataFrame, lookups: Lookups, path: str, loss: LossConfig = DEFAULT_LOSS
) -> DataFrame:
    """Return the errors on each quarter's new adverts for a model trained on all earlier ones."""
    examples = _materialize_examples(earliest_listings(history), lookups)
    group_cols = ["quarter_start", "train_rows"]
    predictions = backtest(examples, loss).select(*group_cols, *PREDICTION_COLUMNS)
    errors = median_errors(
        replace_table(predictions, f"{path}/predictions"), group_cols
    )
    return errors.withColumnRenamed("examples", "test_rows")


def tune_price_model(
    history: DataFrame,
    lookups: Lookups,
    path: str,
    trials: Sequence[LossConfig] = DEFAULT_LOSS_GRID,
) -> DataFrame:
    """Cross-validate `trials` on the training set, then refit and save the best (`chosen`) one."""
    spark = history.sparkSession
    examples = _materialize_examples(
        current_listings(history).filter(f"NOT {IS_HOLDOUT}"), lookups
    )
    predictions = cross_validate(examples, trials).select(
        "trial", "settings", *PREDICTION_COLUMNS
    )
    errors = median_errors(
        replace_table(predictions, f"{path}/predictions"), ["trial", "settings"]
    )
    results = (
        errors.drop("baseline_error")
        .withColumnRenamed("model_error", "cv_error")
        .collect()
    )
    if best := min(
        results, key=lambda result: (result.cv_error, result.trial), default=None
    ):
        ModelStore(spark, path).save(fit_model(examples, trials[best.trial - 1]))
    records = [{**result.asDict(), "chosen": result is best} for result in results]
    return local_table(spark, records, TRIAL_RESULTS_SCHEMA)


def _materialize_examples(
    listings: DataFrame, lookups: Lookups, id_col: str = "row_id"
) -> DataFrame:
    return scratch_table(
        build_price_examples(listings, lookups, id_col), "price-examples"
    )
