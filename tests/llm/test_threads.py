"""All messages and names in these tests are synthetic."""

from random import Random
from textwrap import fill, indent

import pyarrow.parquet as pq
import pytest

from slopewise.llm import jobs
from slopewise.llm.quotes import own_text
from slopewise.llm.threads import build_conversations
from tests.llm.made_up import generate_text, add_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def build_quoted_reply(original: str, text: str) -> str:
    return (
        f"On Monday, Sam wrote:\n{indent(original, '> ', lambda line: True)}\n\n{text}"
    )


def entries(frame, texts: list[str], **options) -> list:
    """Build one conversation from the texts and return its messages across all parts."""
    messages_df = frame(
        MESSAGE_SCHEMA, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    parts = sorted(build_conversations(messages_df, **options).collect())
    return [entry for part in parts for entry in part.messages]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("  untouched\n\n\nas it was\n", "  untouched\n\n\nas it was\n"),
        ("Yes.\n\nAm Montag schrieb Kim:\n\n> Ready?\n>> Soon.", "Yes."),
        ("> one\r\nfirst\r\n > > two\r\nsecond", "first\n\nsecond"),
        (
            "> why?\n```\n>>> 1 > 0\n```\nI wrote:\nthis",
            "```\n>>> 1 > 0\n```\nI wrote:\nthis",
        ),
        ("> only a quote", ""),
    ],
)
def test_quotes_and_their_attributions_are_removed(text, own):
    assert own_text(text) == own


@pytest.mark.parametrize("part_chars", [10**6, 1_000], ids=["one part", "many parts"])
def test_reconstructs_reply_trees(frame, part_chars):
    rng = Random(0)
    bodies = []
    texts = []
    parents = []
    for turn in range(60):
        bodies.append(f"{generate_text(turn, 9)}. {generate_text(-turn - 100, 7)}?")
        parent = (
            rng.choice([None, *[turn - 1] * 4, rng.randrange(turn)]) if turn else None
        )
        texts.append(
            bodies[turn]
            if parent is None
            else build_quoted_reply(texts[parent], bodies[turn])
        )
        parents.append(parent)

    def walk_replies(parent: int | None, root: int | None = None) -> list[tuple]:
        replies = []
        for turn in (turn for turn in range(60) if parents[turn] == parent):
            thread = turn if root is None else root
            replies += [
                (turn, "user", bodies[turn], parent, thread),
                *walk_replies(turn, thread),
            ]
        return replies

    actual = list(map(tuple, entries(frame, texts, part_chars=part_chars)))
    positions = {entry[0]: index for index, entry in enumerate(actual)}
    assert sorted(actual) == sorted(walk_replies(None))
    assert all(
        positions.get(parent, -1) < positions[turn]
        for turn, parent in enumerate(parents)
    )
    assert part_chars == 1_000 or actual == walk_replies(None)


def test_links_replies_from_reformatted_partial_and_nested_quotes(frame):
    root_text = f"{generate_text(1, 30)}. Thanks!"
    texts = [
        root_text,
        "I doubt that. Thanks!",
        build_quoted_reply(fill(root_text.upper(), 30), "Wrapped anew."),
        build_quoted_reply(
            build_quoted_reply(root_text, "I doubt that."),
            "This tells what the second one answered.",
        ),
        build_quoted_reply("Nobody here said this.", "Said later."),
        build_quoted_reply("Said much later.", "A quote cannot point ahead."),
        "Said much later.",
    ]
    links = [(entry.turn, entry.reply_to) for entry in entries(frame, texts)]
    assert links == [(0, None), (1, 0), (3, 1), (2, 0), (4, None), (5, None), (6, None)]


def test_handles_edge_case_rows(frame):
    long_text = generate_text(0, 100_000)
    rows = [
        (None, None, None, None),
        *[(None, 0, "system", "Hi.")] * 3,
        (None, 1, "bot", "> hi"),
    ]
    rows += [
        (1, 0, "user", long_text),
        (2, 0, "user", "> Hi.\nTie"),
        (2, 0, "bot", "> Hi.\nTie"),
    ]
    conversations = build_conversations(
        add_conflicting_columns(frame(MESSAGE_SCHEMA, rows), "messages", "part")
    ).collect()
    assert {
        row.conv_id: [entry[:4] for entry in row.messages] for row in conversations
    } == {
        None: [(0, "system", "Hi.", None), (1, "bot", "", 0), (None, "user", "", None)],
        1: [(0, "user", long_text, None)],
        2: [(0, "bot", "Tie", None), (0, "user", "Tie", None)],
    }


def test_empty_input_returns_no_rows(frame):
    assert entries(frame, []) == []


def test_job_preserves_turn_order_for_chats_without_quotes(spark, sample_dir):
    expected: dict[int, str] = {}
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        rendered = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + rendered
    transcripts_df = jobs.chat_transcripts(spark, sample_dir)
    assert dict(transcripts_df.select("conv_id", "text").collect()) == expected
