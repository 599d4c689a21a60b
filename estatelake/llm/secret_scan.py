"""Detect credentials and distinguish live secrets from examples by how widely they occur.

An example key from documentation appears under many owners, while a leaked key appears under one,
possibly in many repositories. Candidates are hashed on extraction, so no plaintext secret is
shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.joins import salted_join
from estatelake.scaling.scratch import scratch_table
from estatelake.scaling.sizing import repartition_for_parallelism


class SecretRule(NamedTuple):
    """A regex rule for one type of secret. Its matches are leftmost and non-overlapping."""

    name: str
    pattern: str
    # Capture group containing the secret. It must end where the full match ends.
    group: int = 0
    min_length: int = 1
    # If true, report matches regardless of verdict; otherwise report only live ones.
    is_certain: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        is_certain=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", is_certain=True),
    SecretRule("hex", r"[0-9a-f]{32,}", is_certain=True),
    # Tokens with the published prefix of a well-known service.
    SecretRule(
        "vendor",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|AIza|hf_)[\w-]{20,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]{8,}+)(?=@)", group=1),
    # Long tokens with mixed-case letters and digits. These are suspicious only when rare.
    SecretRule(
        "opaque", r"(?<!\w)(?=\w{24})(?=\w*?[0-9])(?=\w*?[A-Z])(?=\w*?[a-z])\w++"
    ),
)

# Substrings that identify a value as a placeholder.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your_|x{6}|0{8}|12345678"
)
MIN_ENTROPY_BITS = 3.0
ENTROPY_SQL = """
    aggregate(
        transform(
            array_distinct(split(secret, '')),
            symbol -> 1 - length(replace(secret, symbol)) / length(secret)
        ),
        0D,
        (bits, share) -> bits - share * log2(share)
    )
"""


class OwnershipConfig(NamedTuple):
    """Document provenance columns and the thresholds for classifying a secret as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    # A value is an example once it reaches either threshold. The repository threshold applies only
    # to values with multiple owners.
    example_owners: int = 3
    example_repositories: int = 20


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    rules: Sequence[SecretRule] = SECRET_RULES,
) -> DataFrame:
    """Return `(doc_id, findings)` for each row of `docs`, with findings sorted by start, then rule.

    Each finding has the rule name as `kind`, the secret's `start` and `end` (half-open, in code
    points), the `match_start` of the full match (including a prefix such as `token=`), the secret's
    `sha256`, its distinct `owners` and `repositories` counts across `docs`, and a `verdict`. The
    verdict is the first that applies: `example` (widely copied), `placeholder` (does not look
    random), `shared` (multiple owners) or `live`.

    Null counts as a regular owner or repository value, and null text has no findings. Duplicate
    rows each produce an output row but do not inflate repository counts. Other columns are ignored.
    """
    candidates = scratch_table(
        _extract_candidates(docs, ownership, rules), "candidates"
    )
    end_offset = "sum(advance) OVER (PARTITION BY row, kind ORDER BY place)"
    spans = (
        candidates.filter("kind IS NOT NULL")
        .selectExpr("*", f"{end_offset} AS end")
        .filter("sha256 IS NOT NULL")
        .selectExpr("*", "end - length AS start", "end - match_length AS match_start")
        .select("row", "start", "kind", "end", "match_start", "sha256", "is_certain")
    )
    rule_names = F.lit([rule.name for rule in rules])
    finding = F.struct(
        "start",
        "kind",
        "end",
        "sha256",
        "owners",
        "repositories",
        "verdict",
        "match_start",
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)),
        lambda x: x.withField("kind", rule_names[x.kind]),
    )
    findings = (
        salted_join(
            spans, _classify_secrets(candidates, ownership), ["sha256"], "inner"
        )
        .filter("is_certain OR verdict = 'live'")
        .groupBy("row")
        .agg(sorted_findings.alias("findings"))
    )
    return (
        candidates.filter("nvl(place, 0) = 0")
        .join(findings, "row", "left")
        .selectExpr("doc_id", "coalesce(findings, array()) AS findings")
    )


def _extract_candidates(
    docs: DataFrame, ownership: OwnershipConfig, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per match or unmatched document. Secrets below `min_length` get a null hash."""
    ownership_cols = F.col(ownership.owner).alias("owner"), F.col(
        ownership.repository
    ).alias("repository")
    matches = F.concat(
        *(_matches(rule, rule_index) for rule_index, rule in enumerate(rules))
    )
    has_high_entropy = f"{ENTROPY_SQL} >= {MIN_ENTROPY_BITS}"
    return (
        repartition_for_parallelism(
            docs.select("doc_id", *ownership_cols, F.expr("coalesce(text, '') AS text"))
        )
        .withColumn("row", F.monotonically_increasing_id())
        .select("*", F.posexplode_outer(matches).alias("place", "match"))
        .select("row", "doc_id", "owner", "repository", "place", "match.*")
        .selectExpr(
            "*",
            "length(secret) AS length",
            "if(length(secret) >= min_length, sha2(secret, 256), NULL) AS sha256",
            f"NOT secret RLIKE '{PLACEHOLDER_PATTERN}' AND {has_high_entropy} AS looks_live",
        )
        .drop("secret", "min_length")
    )


def _matches(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's matches in `text`, with each end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()),
        lambda segment: F.struct(
            F.lit(rule_index).alias("kind"),
            F.lit(rule.min_length).alias("min_length"),
            F.lit(rule.is_certain).alias("is_certain"),
            (F.length(segment.gap) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole).alias("match_length"),
            segment.secret.alias("secret"),
        ),
    )
    return F.when(F.regexp_like("text", pattern), matches).otherwise(F.array())


def _classify_secrets(candidates: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Classify each secret, counting its owners and repositories in stages to limit skew."""
    verdict_expr = f"""
        CASE
            WHEN owners >= {ownership.example_owners} THEN 'example'
            WHEN owners > 1 AND repositories >= {ownership.example_repositories} THEN 'example'
            WHEN NOT looks_live THEN 'placeholder'
            WHEN owners > 1 THEN 'shared'
            ELSE 'live'
        END
    """
    return (
        candidates.filter("sha256 IS NOT NULL")
        .select("sha256", "looks_live", "owner", "repository")
        .distinct()
        .groupBy("sha256", "looks_live", "owner")
        .count()
        .groupBy("sha256", "looks_live")
        .agg(F.expr("count(*) AS owners"), F.expr("sum(count) AS repositories"))
        .selectExpr("sha256", "owners", "repositories", f"{verdict_expr} AS verdict")
    )
