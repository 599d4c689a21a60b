"""Small synthetic test corpora, including edge-case rows."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = [
    "ka",
    "to",
    "mi",
    "Re",
    "ün",
    "sa",
    "lo",
    "ñe",
    "pu",
    "di",
    "ваш",
    "ox",
    "ber",
    "q7",
]
# Names the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc text_key data start end spans kept Size shard position virtual_slot score copies target"
    " fingerprint first key row place kind owner token window label digest _result _plan _key"
    " _size _draw _salt _entry _hash _scores _place _slice"
).split()


def generate_text(seed, num_words):
    """Generate random nonsense words. Texts with different seeds have no phrase in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n\x0b\x0c\r ", "a"),
    (9004, "One", ""),
    (9005, "ÀB\x00c\x1cd e 😀 İ", "b"),
    (9006, generate_text("twice", 40), "b"),
    (9006, generate_text("twice", 40), "b"),
    (9007, generate_text("one id", 30), None),
    (9007, generate_text("two texts", 30), None),
    (None, generate_text("twice", 40), "a"),
    (-3, generate_text("long", 25_000), "c"),
    (9008, "x" * 70_000, "c"),
]


def documents(spark, rows):
    """Build a DataFrame from `(doc_id, text[, source])` rows and add all `CONFLICTING_COLUMNS`."""
    df = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3, "doc_id")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_other_columns_preserved(result_df, *replaced_columns):
    """Assert that all `CONFLICTING_COLUMNS` except `replaced_columns` keep their values."""
    other_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert set(result_df.select(*other_columns).first()) == {"mine"}
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)


def sort_rows(rows):
    """Sort tuples with nulls first, matching `collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
