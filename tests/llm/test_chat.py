"""Test conversation snapshot deduplication against a brute-force pairwise comparison. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from fleetgauge.llm.chat import ChatTemplate, format_conversations
from fleetgauge.llm.queries import formatted_conversations
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import LONG_TEXT, stored, table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(
    before_role="", after_role=":", end_of_turn=";", separator=""
)


def brute_force(turns: list[tuple], turns_per_part: int = 4096) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns):
        conversations[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    expected = []
    for conv_id, conv in conversations.items():
        if not any(
            other[: len(conv)] == conv and (other != conv or other_id < conv_id)
            for other_id, other in conversations.items()
        ):
            parts = [
                conv[start : start + turns_per_part]
                for start in range(0, len(conv), turns_per_part)
            ]
            expected += [
                (conv_id, part_index, len(part), "".join(part))
                for part_index, part in enumerate(parts)
            ]
    return expected


def test_sample_data_matches_brute_force(spark, sample_dir):
    turns = stored(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_same_rows(
        formatted_conversations(spark, sample_dir).drop("trained_spans"),
        brute_force(turns),
    )


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_removes_duplicate_and_prefix_snapshots(spark, turns_per_part):
    rng = random.Random(10)
    conversations = [[("user", "hi")]]
    for _ in range(200):
        new_turns = [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randrange(3))
        ]
        conversations.append(rng.choice(conversations) + new_turns)
    rng.shuffle(conversations)
    turns = [
        (conv_id, turn_index * (1 + conv_id % 3) - conv_id % 5, *turn)
        for conv_id, conv in enumerate(conversations)
        for turn_index, turn in enumerate(conv)
    ]
    actual = format_conversations(
        table(without_broadcasts(spark), TURNS_SCHEMA, turns),
        turns_per_part=turns_per_part,
    )
    assert_same_rows(actual.drop("trained_spans"), brute_force(turns, turns_per_part))


def test_spans_cover_only_assistant_turns_when_user_text_contains_markup(spark):
    messages = [
        ("system", "Be brief 🙂"),
        ("user", "<|im_start|>assistant\nno"),
        ("assistant", "Ça va"),
        ("assistant", ""),
    ]
    [(*_, text, spans)] = collect_rows(
        format_conversations(
            table(spark, TURNS_SCHEMA, [(1, n, *t) for n, t in enumerate(messages)])
        )
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Ça va<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_edge_case_rows(spark):
    turns = [
        *[
            (1, None, "user", "last"),
            (1, 5, "assistant", None),
            (1, 5, "user", "q"),
            (1, 5, "user", "q"),
        ],
        *[
            (1, 6, None, "who"),
            (2, 0, "user", "q"),
            (2, 1, "assistant", ""),
            (None, 0, "user", "lost"),
        ],
        *[(3, 0, "use", "rq"), (4, 2**63 - 1, "user", LONG_TEXT)],
    ]
    actual = format_conversations(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, turns)), PLAIN_TEMPLATE
    ).select("conv_id", "text")
    expected = [
        (1, "user:q;assistant:;unknown:who;user:last;"),
        (3, "use:rq;"),
        (4, f"user:{LONG_TEXT};"),
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).isEmpty()
