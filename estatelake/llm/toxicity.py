"""Toxicity classifier based on the likelihood ratio of toxic and non-toxic language models."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.names import unused_name
from estatelake.llm.arrays import row_ranges
from estatelake.llm.calibration import Calibration, calibrate
from estatelake.llm.documents import TEXT_BYTES_SQL
from estatelake.llm.kneser_ney import (
    CLASSES,
    ClassModels,
    SmoothingConfig,
    fit_class_models,
)
from estatelake.operators.unions import union_batches
from estatelake.scaling.concurrency import run_concurrently
from estatelake.scaling.scratch import (
    passing_scratch,
    releasing_shuffles,
    scratch_path,
    scratch_table,
)
from estatelake.scaling.sizing import (
    shuffle_partition_count,
    repartition_for_parallelism,
)
from estatelake.scaling.small_tables import local_table
from estatelake.sources.files import Folder

SCORE_COLUMNS = ("ordinary_log_likelihood", "toxic_log_likelihood", "score")
CALIBRATION_SCHEMA = "margin double, scale double"
FOLDS = 2


class ToxicityModel(NamedTuple):
    """The storage URI of the two language models and their score calibration."""

    # None if either class had no training examples.
    uri: str | None
    # Applied to the log-likelihood margin (toxic minus ordinary), in nats per word.
    calibration: Calibration = Calibration()

    def scores(self) -> Column:
        """Score column `text` as a struct of `SCORE_COLUMNS`. Each task loads the models once."""

        @F.arrow_udf(", ".join(f"{column} double" for column in SCORE_COLUMNS))
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            models = self.uri and ClassModels(self.uri)
            pa.default_memory_pool().release_unused()
            for texts in batches:
                log_likelihoods = np.zeros((len(CLASSES), len(texts)))
                for rows in row_ranges(texts) if models else ():
                    log_likelihoods[:, rows] = models.log_likelihoods(texts[rows])
                ordinary, toxic = log_likelihoods
                score = self.calibration.scores(toxic - ordinary)
                yield pa.StructArray.from_arrays(
                    [ordinary, toxic, score], SCORE_COLUMNS
                )

        return score_batches(F.expr(TEXT_BYTES_SQL))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 10_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
    path: str | None = None,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled in `labels(doc_id, toxic)`.

    Up to `max_examples_per_class` documents are sampled per class by id hash. This is the only size
    limit: words and bigrams are not pruned. Null labels are ignored, conflicting labels resolve to
    toxic, and texts are deduplicated. If either class has no examples, the model classifies nothing
    as toxic. The model is saved in the shared scratch folder, or at `path` for `load_toxicity`.

    Scores are calibrated on out-of-fold predictions for the same examples.
    """
    spark = docs.sparkSession
    labelled = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(int(toxic) != 0)) AS label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(labelled.groupBy("label").count().collect())
    if len(class_sizes) < len(CLASSES):
        return ToxicityModel(None)
    class_dfs = [
        labelled.filter(f"label = {label}").orderBy(F.xxhash64("doc_id"), "doc_id")
        for label in CLASSES
    ]
    sample = scratch_table(
        union_batches(*(df.limit(max_examples_per_class) for df in class_dfs)),
        "examples",
    )
    examples = scratch_table(
        docs.selectExpr("doc_id", f"{TEXT_BYTES_SQL} AS data")
        .join(F.broadcast(sample), "doc_id")
        .select("label", "data")
        .distinct(),
        "example-texts",
    )
    path = path or scratch_path(spark, "toxicity")
    with releasing_shuffles(spark), passing_scratch(spark):
        jobs = (
            partial(_out_of_fold_margins, examples, fold, smoothing)
            for fold in range(FOLDS)
        )
        margins, labels = map(
            np.array, pa.concat_tables(run_concurrently(spark, jobs)).columns
        )
    calibration = calibrate(
        margins, labels, np.array([class_sizes[label] for label in CLASSES])
    )
    uri = fit_class_models(
        examples.repartition(shuffle_partition_count(spark), "data"), path, smoothing
    )
    local_table(spark, [calibration._asdict()], CALIBRATION_SCHEMA).write.parquet(
        f"{path}/calibration"
    )
    return ToxicityModel(uri, calibration)


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the model saved at `path` by `fit_toxicity`."""
    folder = Folder(spark, path)
    if not folder.has_committed("calibration"):
        raise FileNotFoundError(f"No toxicity model has been stored at {path}")
    calibration_df = spark.read.schema(CALIBRATION_SCHEMA).parquet(
        f"{path}/calibration"
    )
    return ToxicityModel(folder.uri(), Calibration(*calibration_df.first()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `SCORE_COLUMNS` to `docs`, computed from the full `text` and no other column.

    Log-likelihoods are per word. `score` ranges from 0 to 1, and 0.5 or higher means toxic. A text
    that is null or has no words gets log-likelihoods of 0 and a score below 0.5. Each input row is
    returned exactly once, and existing columns with the same names are overwritten.
    """
    scored, struct_col = _with_scores(docs, model)
    return scored.withColumns({c: F.col(struct_col)[c] for c in SCORE_COLUMNS}).drop(
        struct_col
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter `docs` to the rows that score below 0.5, preserving the input schema."""
    scored, struct_col = _with_scores(docs, model)
    return scored.filter(f"{struct_col}.score < 0.5").drop(struct_col)


def _out_of_fold_margins(
    examples: DataFrame, fold: int, smoothing: SmoothingConfig
) -> pa.Table:
    """Train on the other folds and return the margin (`lead`) and `label` per held-out example."""
    spark = examples.sparkSession
    in_fold = f"pmod(xxhash64(data), {FOLDS}) = {fold}"
    train_df = examples.filter(f"NOT {in_fold}").repartition(
        shuffle_partition_count(spark), "data"
    )
    model = ToxicityModel(
        fit_class_models(train_df, scratch_path(spark, "fold"), smoothing)
    )
    holdout_df = examples.filter(in_fold).selectExpr("label", "string(data) AS text")
    margin_sql = "toxic_log_likelihood - ordinary_log_likelihood AS lead"
    return score_toxicity(holdout_df, model).selectExpr(margin_sql, "label").toArrow()


def _with_scores(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, str]:
    struct_col = unused_name("scores", docs.columns)
    return (
        repartition_for_parallelism(docs).withColumn(struct_col, model.scores()),
        struct_col,
    )
