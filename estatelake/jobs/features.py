"""Jobs that write tables derived from cards, listing history and lookups."""

from pyspark.sql import DataFrame

from estatelake.operators.cards import quarantine_cards
from estatelake.operators.features import Lookups, featurize_listings
from estatelake.scaling.concurrency import run_concurrently
from estatelake.sources.batches import replace_table


def validate_and_store_cards(
    cards: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split raw cards into `accepted` and `quarantine` tables under `path`, and read both back."""
    accepted, rejected = quarantine_cards(cards)
    stored_accepted, stored_rejected = run_concurrently(
        cards.sparkSession,
        [
            lambda: replace_table(accepted, f"{path}/accepted"),
            lambda: replace_table(rejected, f"{path}/quarantine"),
        ],
    )
    return stored_accepted, stored_rejected


def backfill_history_features(
    history: DataFrame, lookups: Lookups, path: str
) -> DataFrame:
    """Featurize the full history and write it to `path`, overwriting any previous backfill."""
    return replace_table(featurize_listings(history, lookups), path)
