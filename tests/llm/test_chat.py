"""All conversations here are made up for the tests."""

from hashlib import sha256
from random import Random

from apportion.llm.chat import (
    TURN_START,
    format_conversations,
    parse_turns,
    split_long_conversations,
)
from apportion.llm.queries import conversation_digests, round_trip_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
)
from tests.support import values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_conversation_with_loss_spans(spark):
    rows = [(1, 1, "assistant", "é <|im_end|>"), (1, 0, "user", "hi\\")]
    (row,) = collect_records(format_conversations(create_df(spark, rows, TURNS_SCHEMA)))
    assert (
        row["formatted"]
        == "<|im_start|>user\nhi\\<|im_end|>\n<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
    )
    assert row["loss_spans"] == [{"start": 53, "end": 66}]


def test_arbitrary_turns_round_trip(spark):
    rng = Random(12)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        *"<|\\",
        "<\\|",
        *"\n\r",
        "assistant",
        "é\U0001f600",
        "%0A",
        "+",
        "$1",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", "assistant", "Assistant", None, generate_text()]
        )

    conv_ids = [None, *range(30)]
    turn_numbers = [None, *range(-9, 9)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            generate_role(),
            generate_text(),
        )
        for _ in range(300)
    ]
    rows += [(77, turn, generate_role(), generate_text()) for turn in range(200)] + [
        (78, 0, "assistant", "again")
    ] * 40
    rows += [
        (79, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "<" + "\\" * 900_000])
    ]
    rng.shuffle(rows)
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    formatted_df = format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)), turns_per_part=8
    )
    full_texts = dict.fromkeys(expected, "")
    for part in sorted(collect_records(formatted_df), key=lambda part: part["part"]):
        assert 1 <= part["formatted"].count(TURN_START) <= 8
        full_texts[part["conv_id"]] += part["formatted"]
    assert {
        conv_id: parse_turns(rendered) for conv_id, rendered in full_texts.items()
    } == expected

    digests = {
        row.pop("conv_id"): row
        for row in collect_records(conversation_digests(formatted_df))
    }
    for conv_id, turns in expected.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert digests[conv_id] == {
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(full_texts[conv_id]),
        }


def test_only_multipart_conversations_are_reassembled_for_digests(spark):
    turns_by_conv = {
        1: [0, 1, 2, 3],
        2: [3, 4],
        3: [0] * 5,
        4: [None, None],
        5: [0, None],
        6: [8, 11],
        None: [9, 0, 5],
    }
    rows = [
        (conv_id, turn, "assistant", f"<|{turn}")
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, [*rows, (7, None, None, None)], TURNS_SCHEMA)
    )
    long_ids, short_ids = (
        {row["conv_id"] for row in collect_records(df)}
        for df in split_long_conversations(turns_df, 4)
    )
    assert (long_ids, short_ids) == ({2, 3, 5, None}, {1, 4, 6, 7})
    assert values(round_trip_digests(turns_df, 4)) == values(
        conversation_digests(format_conversations(turns_df))
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_records(
            conversation_digests(
                format_conversations(create_df(spark, [], TURNS_SCHEMA))
            )
        )
        == []
    )
    assert collect_records(round_trip_digests(create_df(spark, [], TURNS_SCHEMA))) == []
