"""Mix sources to target weights using Pareto order sampling.

A source whose target is 1.4 times its word count contributes one full copy of every document, plus
a sample for the remaining 0.4. Inclusion probabilities are chosen so that the sample's expected
word count equals that remainder, and their sum determines the sample size. Documents are ranked by
random odds divided by their inclusion odds, and the sample is taken from the start of the ranking
(Rosén, "On sampling with probability proportional to size", 1997).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.names import unused_name
from estatelake.scaling.joins import salted_join
from estatelake.scaling.ordered import OrderedGroups, number_rows
from estatelake.scaling.picks import first_per_key
from estatelake.scaling.scratch import scratch_table

WORD_COUNT = r"coalesce(bigint(regexp_count(text, r'\S+')), 0)"
# Wrap the join key in a struct to make the join null-safe.
SOURCE_KEY = "struct(source)"
SLICE_ROWS = 1_000


class MixConfig(NamedTuple):
    """Size and sampling settings for a mix. Sizes are measured in words."""

    # Target size of the mix, as a multiple of the total input size.
    total: float = 1.5
    # Maximum contribution of a source, as a multiple of its own size.
    max_epochs: float = 2.0
    # Inclusion probability scales with document size to this power; 0 gives uniform sampling.
    size_exponent: float = 0.5
    # Sample word counts vary, so draw this many samples and keep the one closest to the target.
    draws: int = 16
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, repeating `cycle` over sources in code point order, null last."""
    source_names = docs.select("source").distinct()
    sources = scratch_table(
        source_names.selectExpr(
            "source", "int(source IS NULL) AS absent", "nvl(source, '') AS name"
        ),
        "sources",
    )
    weights = F.lit([float(weight) for weight in cycle])
    return number_rows(sources, ["absent", "name"], "place").select(
        "source", weights[F.expr(f"int((place - 1) % {len(cycle)})")].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and `copies` to emit.

    The mix is allocated according to `weights(source, weight)`. Any allocation beyond a source's
    `max_epochs` cap is redistributed to the others. Null is treated as a regular source, and a
    source without a positive weight contributes nothing. Texts are split on ASCII whitespace; a
    text without words gets only its source's whole copies. Duplicate rows have the same rank, so
    either all or none are sampled. The result is deterministic for the same rows and seed, and
    empty input gives empty output.
    """
    planned, plan_col = _with_plan(docs, weights, config)
    fields = planned.schema[plan_col].dataType.names
    return planned.withColumns(
        {field: F.col(plan_col)[field] for field in fields}
    ).drop(plan_col)


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row of `docs` as many times as `plan_mix` specifies, keeping the input columns."""
    planned, plan_col = _with_plan(docs, weights, config)
    return planned.withColumn(
        plan_col, F.expr(f"explode(array_repeat(0, {plan_col}.copies))")
    ).drop(plan_col)


def _with_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, str]:
    """Return `docs` with the plan added as a struct column, and the name of that column.

    Ranking needs only document sizes. Copy counts then come from a join to one plan row per
    source, so texts are not shuffled as long as the plan table is small enough to broadcast.
    """
    doc_hash_sql = f"xxhash64({config.seed}, bigint(doc_id), text)"
    doc_sizes = scratch_table(
        docs.selectExpr(
            f"{SOURCE_KEY} AS key",
            f"{WORD_COUNT} AS size",
            f"{doc_hash_sql} AS identity",
        ),
        "sizes",
    )
    histogram = scratch_table(doc_sizes.groupBy("key", "size").count(), "histogram")
    quotas = _compute_quotas(histogram, weights, config)
    sampling_designs = scratch_table(
        _with_sample_sizes(quotas, histogram, config), "designs"
    )
    plans = scratch_table(
        sampling_designs.join(
            _select_best_draws(doc_sizes, sampling_designs, config), "key", "left"
        ),
        "plans",
    )

    key_col, size_col, plan_col = (
        unused_name(name, docs.columns) for name in ("key", "size", "plan")
    )
    joined = salted_join(
        docs.withColumns({key_col: F.expr(SOURCE_KEY), size_col: F.expr(WORD_COUNT)}),
        plans.selectExpr(f"key AS {key_col}", f"struct(*) AS {plan_col}"),
        [key_col],
    )
    rank_sql = _sampling_rank_sql(
        doc_hash_sql,
        f"{plan_col}.draw",
        _inclusion_probability_sql(size_col, f"{plan_col}.chance", config),
    )
    copies_sql = f"{plan_col}.whole_copies + if({size_col} > 0 AND {rank_sql} <= {plan_col}.last_rank, 1, 0)"
    plan_sql = f"struct({size_col} AS size, {plan_col}.source_size, {plan_col}.target, {copies_sql} AS copies)"
    return (
        joined.withColumn(plan_col, F.expr(plan_sql)).drop(key_col, size_col),
        plan_col,
    )


def _compute_quotas(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target`, `whole_copies` and `remainder` of words left to sample."""
    source_weights = weights.groupBy(F.expr(f"{SOURCE_KEY} AS key")).agg(
        F.expr("max(weight) AS weight")
    )
    sources = scratch_table(
        histogram.groupBy("key")
        .agg(F.expr("sum(size * count) AS source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.expr("greatest(double(weight), 0D)"))
        .withColumn("ceiling", F.expr(f"source_size * {config.max_epochs}D")),
        "sources",
    )
    return sources.selectExpr(
        "key",
        "source_size",
        f"least(ceiling, weight * {_words_per_weight(sources, config.total)!r}D) AS target",
        "coalesce(int(try_divide(target, source_size)), 0) AS whole_copies",
        "target - whole_copies * source_size AS remainder",
    )


def _words_per_weight(sources: DataFrame, size_multiplier: float) -> float:
    """Find words per unit weight by water-filling, redistributing the excess of capped sources."""
    level = 0.0
    while True:
        is_capped_sql = f"weight * {level!r}D >= ceiling"
        remaining_sql = f"sum(source_size) * {size_multiplier}D - sum(if({is_capped_sql}, ceiling, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_sql}, sum(if({is_capped_sql}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_sample_sizes(
    quotas: DataFrame, histogram: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the scale factor (`chance`) and sum (`sample_size`) of per-source inclusion probabilities.

    Probabilities are capped at 1. If all documents above a size threshold are always included, the
    others must supply the rest of the remainder; the correct factor is the maximum over all
    thresholds. Tasks process one row per distinct size, and sum decimals so that the result does
    not depend on row order.
    """
    importance_sql = f"pow(size, {config.size_exponent})"
    window_sql = f"OVER (PARTITION BY key ORDER BY {importance_sql})"
    guaranteed_words_sql = f"source_size - sum(count * size) {window_sql}"
    cumulative_mass_sql = (
        f"sum(cast(count * size * {importance_sql} AS decimal(28, 6))) {window_sql}"
    )
    expected_docs_sql = f"cast(count * least({_inclusion_probability_sql('size', 'chance', config)}, 1) AS decimal(28, 9))"
    sample_sizes = (
        histogram.filter("size > 0")
        .join(quotas, "key")
        .selectExpr(
            "key",
            "size",
            "count",
            f"(remainder - ({guaranteed_words_sql})) / {cumulative_mass_sql} AS asked",
        )
        .selectExpr("*", "max(asked) OVER (PARTITION BY key) AS chance")
        .groupBy("key", "chance")
        .agg(F.expr(f"bigint(round(sum({expected_docs_sql}))) AS sample_size"))
    )
    return quotas.join(sample_sizes, "key", "left")


def _inclusion_probability_sql(size: str, scale_factor: str, config: MixConfig) -> str:
    return f"({scale_factor} * pow({size}, {config.size_exponent}))"


def _sampling_rank_sql(doc_hash: str, draw: str, inclusion_prob: str) -> str:
    """Build SQL for random odds / inclusion odds. Documents with probability >= 1 rank first."""
    uniform_sql = f"(((xxhash64({draw}, {doc_hash}) >>> 12) + 0.5D) / {2**52})"
    odds_ratio_sql = f"try_divide({uniform_sql} * (1 - {inclusion_prob}), (1 - {uniform_sql}) * {inclusion_prob})"
    return f"if({inclusion_prob} >= 1, -{uniform_sql}, {odds_ratio_sql})"


def _select_best_draws(
    doc_sizes: DataFrame, sampling_designs: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's `draw` closest in word count to the remainder, with its `last_rank`."""
    sampled_sources = sampling_designs.filter("sample_size > 0")
    eligible = salted_join(
        doc_sizes.filter("size > 0"), sampled_sources, ["key"], "inner"
    )
    rank_sql = _sampling_rank_sql(
        "identity", "draw", _inclusion_probability_sql("size", "chance", config)
    )
    ranked = scratch_table(
        eligible.selectExpr(
            "*", f"explode(sequence(1, {config.draws})) AS draw"
        ).selectExpr(
            "key", "draw", "size", "sample_size", "remainder", f"{rank_sql} AS rank"
        ),
        "ranks",
    )
    samples = (
        OrderedGroups.of(ranked, ["key", "draw"], ["rank"], SLICE_ROWS)
        .with_running_sum("place", "1")
        .to_frame()
        .filter("place <= sample_size")
        .groupBy("key", "draw", "remainder")
        .agg(F.expr("sum(size) AS words"), F.expr("max(rank) AS last_rank"))
    )
    best_draws = first_per_key(samples, ["key"], "abs(words - remainder), draw")
    return best_draws.select("key", "draw", "last_rank")
