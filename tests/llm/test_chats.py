import random

from estatelake.llm import chats as formatting
from estatelake.llm.chats import ChatTemplate, format_chats
from tests.support import (
    make_df,
    group_by_key,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

# All chat turns in these tests are synthetic.
TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, place string, digest string"
)


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr("estatelake.llm.chats.SLICE_ROWS", 20)
    rng = random.Random(0)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "ja 😀")]
    chats = {
        conv_id: rng.choices(choices, k=rng.randint(1, 5)) for conv_id in range(200)
    }
    long_chat = rng.choices(choices, k=300)
    chats |= {
        500: long_chat[:299],
        501: long_chat,
        502: long_chat,
        503: [*long_chat[:200], ("user", "no")],
    }
    rows = [
        (conv_id, 10 * i + conv_id, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    formatted = format_chats(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=128)
    parts_by_conv = group_by_key(
        collect_dicts(formatted.orderBy("part")), lambda row: row["conv_id"]
    )
    assert set(parts_by_conv) == {
        conv_id
        for conv_id, turns in chats.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }
    for conv_id, parts in parts_by_conv.items():
        trained_texts = [
            p["text"][s["start"] : s["end"]] for p in parts for s in p["trained_spans"]
        ]
        assert "".join(part["text"] for part in parts) == format_chatml(chats[conv_id])
        assert trained_texts == [
            f"{text}<|im_end|>" for role, text in chats[conv_id] if role == "assistant"
        ]
        assert parts[0]["n_copies"] == list(chats.values()).count(chats[conv_id])
    assert [part["n_turns"] for part in parts_by_conv[501]] == [128, 128, 44]
    assert "Python" not in get_physical_plan(formatted)


def test_drops_prefixes_before_rendering_and_keeps_long_chat_in_one_row(
    spark, monkeypatch
):
    lengths = [*range(1, 60), 1_200]
    turn_counts = []
    original_render = formatting._rendered
    rows = [
        (length, turn, "user", f"turn {turn}")
        for length in lengths
        for turn in range(length)
    ]

    def render_spy(turns, template):
        turn_counts.append(turns.count())
        return original_render(turns, template)

    monkeypatch.setattr(formatting, "_rendered", render_spy)
    formatted = format_chats(make_df(spark, TURNS_SCHEMA, rows))
    expected_text = format_chatml(("user", f"turn {turn}") for turn in range(1_200))
    assert collect_sorted_tuples(formatted, "conv_id", "text") == [
        (1_200, expected_text)
    ] and turn_counts == [1_200]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 100_000
    rows = [
        *[
            (1, 0, None, None),
            (1, None, "bot", "last"),
            (1, 5, "me", "x"),
            (1, 5, "me", "x"),
        ],
        *[
            (2, 0, "me", "tie"),
            (2, 0, "me", "other"),
            (3, 7, "me", "other"),
            (3, 7, "me", "tie"),
        ],
        *[
            (4, 0, "a", "bc"),
            (5, 0, "ab", "c"),
            (6, 0, "me", "forged;"),
            (7, 0, "bot", long_text),
        ],
        (None, 0, "me", "homeless"),
    ]
    formatted = format_chats(
        make_df(spark, TURNS_SCHEMA, rows), ChatTemplate("", ":", ";", "", "bot")
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(formatted, "conv_id", "text", "has_markup")
    }
    assert actual.pop(2)[0] in ("me:tie;me:other;", "me:other;me:tie;")
    assert actual == {
        1: ("unknown:;me:x;bot:last;", False),
        4: ("a:bc;", False),
        5: ("ab:c;", False),
        6: ("me:forged;;", True),
        7: (f"bot:{long_text};", False),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, TURNS_SCHEMA, [])).count() == 0
