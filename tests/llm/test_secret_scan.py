import hashlib
import random
import re
from operator import itemgetter

from estatelake.llm.queries import secret_spans
from estatelake.llm.secret_scan import OwnershipConfig, scan_secrets
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows
from tests.support import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

# All credentials in this file are fake test data.
TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWd",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ),
    *("AKIA", "Q7ZP2M", "secret", "0f9e8d7c6b5a4f3e", "short", "x+/_.-"),
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def brute_force_secret_spans(text):
    spans = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_high_confidence_findings_match_brute_force(spark, without_broadcast):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(200)]
    texts += [
        "token: secret: abcdefghij",
        "token=" + "0f9e" * 8,
        "😀 token=abcdefgh " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *EDGE_CASE_DOCUMENTS,
    ]
    scanned_df = scan_secrets(documents(spark, rows))

    def get_high_confidence_spans(findings):
        kinds = [rule[0] for rule in RULES]
        return [
            (f["kind"], f["start"], f["end"]) for f in findings if f["kind"] in kinds
        ]

    expected = sort_rows((row[0], brute_force_secret_spans(row[1])) for row in rows)
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert (
        sort_rows(
            (r["doc_id"], get_high_confidence_spans(r["findings"]))
            for r in collect_dicts(scanned_df)
        )
        == expected
    )
    assert "Python" not in get_physical_plan(scanned_df)


def test_reported_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = {
        '😀 API_key" : "abcdefgh"': "assign:2:22",
        "token=" + "0f9e" * 8: "assign:0:38,hex:6:38",
        "0f9e" * 8 + "apikey=AKIAQ7ZP2MQ7ZP2M": "hex:0:33,assign:32:55,access:39:55",
        "token=short": "",
        None: "",
    }
    docs_df = make_df(spark, "doc_id bigint, text string", enumerate(cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(cases.values())
    ]


def test_ownership_separates_examples_from_live_credentials(spark):
    example_text = "token = kV9wQ2nB7xLm and ghp_Zx81Lq0PbN4tR7vKc2WdY5hJ"
    leaked_text = "Hq3Zt8Lw1Xn6Vb0Rk5Mc9Jd2Fs in db://admin:p7!Wq2#zLk9@host"
    rows = [(n, example_text, f"owner{n}", "docs") for n in range(3)]
    rows += [(10 + n, leaked_text, None, f"repository{n % 25}") for n in range(50)]
    rows += [(100, "password: aaaaaaaa sk-your_key_goes_right_here", "a", "r")]
    rows += [(101 + n, "secret=u4Tg7Yh2Np", owner, "r") for n, owner in enumerate("ab")]
    docs_df = make_df(
        spark, "doc_id bigint, text string, org string, project string", rows
    )
    get_summary = itemgetter("kind", "owners", "repositories", "verdict")
    findings_by_id = {
        row["doc_id"]: list(map(get_summary, row["findings"]))
        for row in collect_dicts(
            scan_secrets(docs_df, OwnershipConfig("org", "project"))
        )
    }
    assert findings_by_id[0] == [("assign", 3, 3, "example")]
    assert findings_by_id[10] == [
        ("opaque", 1, 25, "live"),
        ("url_password", 1, 25, "live"),
    ]
    assert findings_by_id[100] == [("assign", 1, 1, "placeholder")]
    assert findings_by_id[101] == [("assign", 2, 2, "shared")]


def test_ownership_counts_match_brute_force(spark):
    rng = random.Random(2)
    secrets = [
        "Qz7" + "".join(rng.sample("abcdefghijkmnopqrstuvwyzRSTUV", 24))
        for _ in range(60)
    ]
    rows = [
        (
            n,
            " ".join(rng.sample(secrets, 2)),
            rng.choice(["a", "a", "b", None]),
            f"r{n % 5}",
        )
        for n in range(80)
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, org string, project string", rows
    )
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(
            scan_secrets(docs_df, OwnershipConfig("org", "project"))
        )
    }
    for doc_id, text, _, _ in rows:
        repos_by_secret = {
            secret: {row[2:] for row in rows if secret in row[1]}
            for secret in text.split()
        }
        live_secrets = [
            secret
            for secret in repos_by_secret
            if len({owner for owner, _ in repos_by_secret[secret]}) == 1
        ]
        expected = [
            (text.index(secret), len(repos_by_secret[secret]))
            for secret in live_secrets
        ]
        assert (
            list(
                map(
                    itemgetter("start", "repositories"),
                    results_by_id[doc_id]["findings"],
                )
            )
            == expected
        )


def test_detects_long_url_password(spark):
    # Fake credential used only for this test.
    text = f"db://{'u' * 300}:{'p7!Wq2#zLk' * 100}@host"
    [row] = collect_dicts(scan_secrets(documents(spark, [(1, text, "a")])))
    assert [(f["kind"], f["end"] - f["start"]) for f in row["findings"]] == [
        ("url_password", 1000)
    ]


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
