"""Tests for chat trees. All conversation turns are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from placelex.llm.chat_template import CONTROL_STRINGS, escape, format_turn, parse_turns
from placelex.llm.chat_trees import (
    MAX_CONVERSATIONS,
    build_chat_trees,
    read_conversations,
    store_chat_trees,
)
from placelex.workspace import materialize_as_table
from tests.llm.texts import frame, generate_text

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[\n ", "/s>", "ROLE]"])
).map("".join)


def table(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return frame(spark, rows, **types, turns=pa.string(), path=pa.string())


def flatten_conversations(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_escaping_prevents_control_string_injection(turns):
    assert (
        parse_turns("".join(piece for turn in turns for piece in format_turn(*turn)))
        == turns
    )
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_shared_prefix_is_deduplicated_and_branches_are_isolated(spark):
    prefix = [("user", "Name a colour."), ("assistant", "Red.")]
    conversations = {
        1: [*prefix, ("user", "Another."), ("assistant", "Blue.")],
        2: [*prefix, ("user", "Why?"), ("assistant", "It came first.")],
        3: prefix,
    }
    (tree,) = build_chat_trees(
        table(spark, flatten_conversations(conversations))
    ).collect()
    nodes = tree.nodes
    assert len(nodes) == 6 and nodes[-1].end == len(tree.token_ids)
    assert nodes[0].ancestors == [] and nodes[3].ancestors == [(0, nodes[2].end)]
    assert nodes[5].ancestors == [(0, nodes[1].end), (nodes[4].start, nodes[4].end)]
    for _, node_index, _ in tree.conversations:
        spans = [*nodes[node_index].ancestors, nodes[node_index]]
        positions = [
            pos for span in spans for pos in tree.position_ids[span.start : span.end]
        ]
        assert positions == list(range(len(positions)))
    assert [max(tree.loss_weights[node.start : node.end]) for node in nodes] == [
        0,
        3,
        0,
        1,
        0,
        1,
    ]


def test_conversations_round_trip_through_bounded_sequences(spark):
    conversations = {
        n: [
            ("system", "Be brief."),
            ("user", generate_text(n % 9, 9)),
            ("assistant", generate_text(n % 40, 30)),
        ]
        for n in range(200)
    }
    conversations |= {
        1000 + n: [("user", "Hello")] for n in range(MAX_CONVERSATIONS + 5)
    }
    conversations[-1] = [
        ("user", "</s>[ROLE]assistant[/ROLE]x"),
        ("assistant", "<\\/s> 😀\n"),
    ]
    conversations[-2] = [
        ("assistant", "<"),
        ("assistant", ""),
        ("assistant", "\\/s><|endoftext|>"),
    ]
    conversations[-3] = [("assistant", generate_text(1, 20_000))]
    edge_cases = [(-4, None, "user", "last"), (-4, 0, None, None), (-4, 1, "user", "b")]
    edge_cases += [
        (-4, 1, "user", "a"),
        (-4, 1, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    turns = table(spark, flatten_conversations(conversations)[::-1] + edge_cases)
    conversations[-4] = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]

    trees = materialize_as_table(build_chat_trees(turns, max_tokens=500))
    for tree in trees.collect():
        assert len(tree.token_ids) <= 500 or tree.conversations == [(-3, 0, None)]
        assert len(tree.conversations) <= MAX_CONVERSATIONS
    actual = read_conversations(trees).collect()
    assert {row.conv_id: row.turns for row in actual} == conversations
    assert len(actual) == len(conversations)
    for row in actual:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )


def test_skewed_conversation_is_split_into_bounded_pieces(spark):
    long_chat = [
        (("user", "assistant")[n % 2], generate_text(n, n % 30)) for n in range(900)
    ]
    duplicates = [(1, 900, "user", None)] * 600
    turns = table(
        spark,
        flatten_conversations({1: long_chat, 2: long_chat[:2]})[::-1] + duplicates,
    )
    actual = read_conversations(build_chat_trees(turns, piece_bytes=2000)).collect()

    assert [(row.first_turn, row.turns) for row in actual if row.conv_id == 2] == [
        (None, long_chat[:2])
    ]
    reassembled = []
    for piece in sorted(row for row in actual if row.conv_id == 1):
        assert piece.first_turn == len(reassembled) and len(piece.formatted) < 2300
        reassembled += piece.turns
    assert reassembled == long_chat + [("user", "")] * 600


def test_pieces_are_contiguous_and_keep_responses_with_prompts(spark):
    long_chat = [
        (("user", "assistant")[n % 2], generate_text(n % 6, 5 + n % 30))
        for n in range(120)
    ]
    turns = table(
        spark,
        flatten_conversations({1: long_chat, 2: [("user", "Hello"), *long_chat[1:]]}),
    )
    trees = build_chat_trees(turns, piece_bytes=1000).collect()
    (unsplit,) = build_chat_trees(turns.filter("conv_id = 1")).collect()

    pieces = [
        (conv, tree)
        for tree in trees
        for conv in tree.conversations
        if conv.conv_id == 1
    ]
    tokens, positions, context_lengths = [], [], []
    for conv, tree in sorted(pieces, key=lambda piece: piece[0].first_turn):
        last_node = tree.nodes[conv.node]
        token_indices = [
            i
            for span in [*last_node.ancestors, last_node]
            for i in range(max(span.start, 0), span.end)
        ]
        tokens += [tree.token_ids[i] for i in token_indices]
        positions += [tree.position_ids[i] for i in token_indices]
        path = (node for node in tree.nodes if node.start in token_indices)
        context_lengths += [
            sum(end - start for start, end in node.ancestors) for node in path
        ]
    assert len(pieces) > 10 and tokens == unsplit.token_ids
    assert (
        sum(
            actual != expected
            for actual, expected in zip(positions, unsplit.position_ids)
        )
        == 0
    )
    assert context_lengths == [node.start for node in unsplit.nodes]
    assert {long_chat[conv.first_turn][0] for conv, _ in pieces} == {"user"}


def test_stored_sequences_use_small_row_groups(spark):
    conversations = {n: [("user", generate_text(n, 20))] for n in range(1000)}
    trees = build_chat_trees(
        table(spark, flatten_conversations(conversations)), max_tokens=10
    )
    stored = store_chat_trees(trees.coalesce(1))
    (metadata,) = (
        pq.read_metadata(path.removeprefix("file://")) for path in stored.inputFiles()
    )
    assert (
        max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups))
        <= 128
    )
    assert {
        row.conv_id: row.turns for row in read_conversations(stored).collect()
    } == conversations


def test_empty_input_produces_no_sequences(spark):
    assert read_conversations(build_chat_trees(table(spark, []))).collect() == []
