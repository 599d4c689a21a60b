"""Tests for the price model's holdout accuracy and absence of target leakage."""

import hashlib
import math
import statistics

import pytest
from pyspark.sql import functions as F

from estatelake.jobs import pricing
from estatelake.models.price import (
    backtest,
    cross_validate,
    fit_model,
    predict,
    build_price_examples,
)
from estatelake.models.robust_regression import (
    FitSpec,
    LinearModel,
    LossConfig,
    fit_linear_models,
)
from estatelake.operators.versions import current_listings
from estatelake.plans import pricing as pricing_queries
from estatelake.plans.inputs import lookups
from estatelake.plans.pricing_sql import NEW_FLATS, QUARTER_BASELINES
from estatelake.scaling.scratch import scratch_table
from estatelake.sources.batches import scan_replaced_table
from estatelake.sources.tables import scan_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    group_by_key,
    collect_dicts,
    collect_sorted_tuples,
)


def median_relative_error(rows, prediction_col="predicted_price"):
    return statistics.median(
        abs(row[prediction_col] - row["price"]) / row["price"] for row in rows
    )


def change_prices_where(df, condition):
    """Return `df` with prices tripled in rows matching `condition`."""
    price_cols = {"price", "rubm2"} & set(df.columns)
    return df.withColumns(
        {name: F.expr(f"{name} * if({condition}, 3, 1)") for name in price_cols}
    )


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return (
        scan_table(spark, data_dir, "listing_history"),
        lookups(spark, data_dir).stored(),
    )


@pytest.fixture(scope="module")
def examples(inputs):
    history_df, lookup_tables = inputs
    return scratch_table(
        build_price_examples(current_listings(history_df), lookup_tables), "examples"
    )


def test_model_beats_baseline_without_holdout_leakage(
    spark, data_dir, inputs, tmp_path
):
    history_df, lookup_tables = inputs
    predictions_df = pricing.update_price_model(
        history_df, lookup_tables, str(tmp_path)
    )
    [errors] = collect_dicts(scan_replaced_table(spark, f"{tmp_path}/errors"))
    perturbed_predictions_df = pricing.update_price_model(
        change_prices_where(history_df, "row_id % 5 = 0"), lookup_tables, str(tmp_path)
    )

    splits = group_by_key(
        brute_force.get_latest_flats(data_dir), lambda flat: flat["row_id"] % 5 == 0
    )
    median_price_per_m2 = statistics.median(flat["rubm2"] for flat in splits[False])
    baseline_error = median_relative_error(
        [{**flat, "guess": flat["m2"] * median_price_per_m2} for flat in splits[True]],
        "guess",
    )
    assert collect_sorted_tuples(predictions_df, "url", "price") == sorted(
        (f["url"], f["price"]) for f in splits[True]
    )
    assert errors["baseline_error"] == pytest.approx(baseline_error)
    assert errors["model_error"] == pytest.approx(
        median_relative_error(collect_dicts(predictions_df))
    )
    assert errors["model_error"] <= 0.7 * baseline_error
    assert dict(
        collect_sorted_tuples(perturbed_predictions_df, "url", "predicted_price")
    ) == pytest.approx(
        dict(collect_sorted_tuples(predictions_df, "url", "predicted_price")), rel=1e-9
    )


def test_model_round_trips_and_handles_unseen_categories(spark, examples, tmp_path):
    model = fit_model(examples)
    store = pricing.ModelStore(spark, str(tmp_path))
    unseen_df = examples.withColumns(
        {"district": F.lit("нигде"), "ln_m2": F.expr("1e9 * (km - 9)")}
    )

    assert store.load(store.save(model)) == model and store.served_version() == 1
    assert all(
        0 < p < math.inf
        for (p,) in collect_sorted_tuples(predict(unseen_df, model), "predicted_price")
    )
    assert fit_model(examples.limit(0)) is None
    assert cross_validate(examples.filter("row_id % 3 = 0")).isEmpty()


def test_expensive_district_is_learned_and_not_flagged_as_anomalous(examples):
    district, _ = examples.groupBy("district").count().orderBy(F.desc("count")).first()
    in_district = F.col("district") == district
    inflated_df = examples.withColumns(
        {
            name: F.col(name) * F.when(in_district, 10).otherwise(1)
            for name in ("price", "rubm2")
        }
    )
    model = fit_model(inflated_df)
    rows = collect_dicts(predict(inflated_df.filter(in_district), model))
    anomalies = [
        row for row in rows if not 0.5 <= row["price"] / row["predicted_price"] <= 2
    ]
    assert len(anomalies) < 0.1 * len(rows) and model.train_rows == examples.count()


def test_fit_recovers_high_cardinality_weights_despite_outliers(spark):
    df = spark.range(20_000).selectExpr(
        "sin(id) AS x",
        "string(id % 1000) AS district",
        "3 + 2 * x + cos(id % 1000) + if(id % 97 = 0, 7, 0) AS y",
    )
    fit_spec = FitSpec(
        "true",
        LinearModel(("x",), ("district",), {}),
        LossConfig(penalty=0.01, tolerance=1e-3),
    )
    [model] = fit_linear_models(df, "y", [fit_spec])
    expected = {f"district={n}": math.cos(n) for n in range(1000)} | {
        "intercept": 3,
        "x": 2,
    }
    assert model.weights == pytest.approx(expected, abs=0.02)


def test_retraining_compares_versions_on_shared_holdout(spark, data_dir):
    rows = collect_dicts(pricing_queries.retrain_after_ingest(spark, data_dir))
    previous_prices = {
        flat["url"]: flat["price"] for flat in brute_force.get_latest_flats(data_dir)
    }
    old_error, new_error = (
        median_relative_error(rows, name)
        for name in ("old_prediction", "new_prediction")
    )

    assert all(hashlib.md5(row["url"].encode()).hexdigest()[0] in "012" for row in rows)
    assert all(
        row["ingested"] or previous_prices[row["url"]] == row["price"] for row in rows
    )
    assert rows[0]["train_rows"] + len({row["url"] for row in rows}) > len(
        previous_prices
    )
    assert {row["served_version"] for row in rows} == {
        2 if new_error <= old_error else 1
    }


def test_worse_model_version_is_saved_but_not_served(spark, inputs, tmp_path):
    history_df, lookup_tables = inputs
    assert pricing.retrain_price_model(
        history_df, lookup_tables, str(tmp_path)
    ).isEmpty()
    corrupted_df = change_prices_where(history_df, f"NOT {pricing.IS_STABLE_HOLDOUT}")
    pricing.retrain_price_model(corrupted_df, lookup_tables, str(tmp_path))

    errors_df = scan_replaced_table(spark, f"{tmp_path}/errors")
    [(_, old_error), (_, new_error)] = collect_sorted_tuples(
        errors_df, "version", "model_error"
    )
    assert (
        old_error < new_error
        and pricing.ModelStore(spark, str(tmp_path)).served_version() == 1
    )


def test_new_listings_are_scored_and_anomalies_flagged(spark, data_dir):
    scores = collect_dicts(pricing_queries.score_new_listings(spark, data_dir))
    expected = run_duckdb_sql(NEW_FLATS, data_dir)

    assert sorted(row["card_id"] for row in scores) == sorted(
        row["card_id"] for row in expected
    )
    assert median_relative_error(scores) <= 0.75 * median_relative_error(
        expected, "baseline_price"
    )
    for row in scores:
        assert row["is_anomaly"] == (
            not 0.5 <= row["price"] / row["predicted_price"] <= 2
        )


def test_backtest_errors_per_quarter(spark, data_dir):
    quarters = collect_dicts(pricing_queries.backtest_price_model(spark, data_dir))

    assert all(
        row.pop("model_error") <= 0.75 * row["baseline_error"] for row in quarters
    )
    assert_same_rows(quarters, run_duckdb_sql(QUARTER_BASELINES, data_dir))


@pytest.mark.parametrize(
    ("evaluate", "changed", "unaffected"),
    [
        (backtest, "datetime >= 1688169600", "quarter_start <= '2023-07-01'"),
        (cross_validate, "row_id % 3 = 1", "row_id % 3 = 1"),
    ],
)
def test_evaluation_has_no_target_leakage(examples, evaluate, changed, unaffected):
    before, after = (
        collect_dicts(evaluate(df).filter(unaffected).select("url", "predicted_price"))
        for df in (examples, change_prices_where(examples, changed))
    )
    assert before
    assert_same_rows(after, before)


def test_tuning_selects_best_hyperparameters_and_saves_model(
    spark, data_dir, inputs, tmp_path
):
    trials = collect_dicts(pricing.tune_price_model(*inputs, str(tmp_path)))
    saved_predictions = collect_dicts(
        scan_replaced_table(spark, f"{tmp_path}/predictions")
    )
    predictions_by_trial = group_by_key(saved_predictions, lambda row: row["trial"])
    train_urls = sorted(
        flat["url"]
        for flat in brute_force.get_latest_flats(data_dir)
        if flat["row_id"] % 5
    )

    assert len({trial["settings"] for trial in trials}) == len(trials) >= 4
    for trial in trials:
        assert (
            sorted(row["url"] for row in predictions_by_trial[trial["trial"]])
            == train_urls
        )
        assert trial["cv_error"] == pytest.approx(
            median_relative_error(predictions_by_trial[trial["trial"]])
        )
        assert trial["chosen"] == (
            trial is min(trials, key=lambda t: (t["cv_error"], t["trial"]))
        )
    assert pricing.ModelStore(spark, str(tmp_path)).load(1).train_rows == len(
        train_urls
    )
