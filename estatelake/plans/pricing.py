"""Price model training, scoring, backtesting and tuning."""

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs import pricing
from estatelake.operators.cards import clean_cards
from estatelake.plans.inputs import ingest_all_pages, load_full_history, lookups
from estatelake.scaling.scratch import scratch_path
from estatelake.scaling.small_tables import empty_table
from estatelake.sources.tables import scan_table, scan_tables


def update_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, and return its predictions for the held-out listings."""
    history = scan_table(spark, data_dir, "listing_history")
    path = scratch_path(spark, "price-model")
    return pricing.update_price_model(history, lookups(spark, data_dir), path).drop(
        "baseline_price"
    )


def score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for listings not in history, and flag underpriced or overpriced ones."""
    history, raw_cards = scan_tables(spark, data_dir, "listing_history", "raw_cards")
    lookup_tables = lookups(spark, data_dir).stored()
    path = scratch_path(spark, "price-model")
    if pricing.train_price_model(history, lookup_tables, path) is None:
        return empty_table(spark, pricing.SCORES_SCHEMA)
    return pricing.score_new_listings(
        clean_cards(raw_cards), history, lookup_tables, path
    )


def backtest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model error on each quarter's new listings, training only on earlier data."""
    history = scan_table(spark, data_dir, "listing_history")
    path = scratch_path(spark, "price-backtest")
    return pricing.backtest_price_model(history, lookups(spark, data_dir), path)


def tune_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters by cross-validation and save the best model."""
    history = scan_table(spark, data_dir, "listing_history")
    path = scratch_path(spark, "price-tuning")
    return pricing.tune_price_model(history, lookups(spark, data_dir), path)


def retrain_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models before and after ingesting new pages, and compare them on held-out listings."""
    lookup_tables = lookups(spark, data_dir).stored()
    path = scratch_path(spark, "price-model")
    pricing.retrain_price_model(load_full_history(spark, data_dir), lookup_tables, path)
    history = ingest_all_pages(spark, data_dir, lookup_tables).read()
    comparison = pricing.retrain_price_model(history, lookup_tables, path)
    return comparison.join(history.select("row_id", "ingested"), "row_id").select(
        "url",
        "price",
        "ingested",
        "old_prediction",
        "new_prediction",
        "train_rows",
        "served_version",
    )
