"""Build prefix trees from conversations so that shared leading turns are trained on only once.

Sorting conversations by their turns yields the depth-first order of their prefix tree: each one
shares a prefix with its predecessor and adds its remaining turns as new nodes. The sorted stream is
packed into training sequences of bounded length, which also spreads a tree with a very common first
turn across tasks. Conversations too long for one task are split into chunks before their turns are
aggregated. Position IDs and attention ranges continue from one chunk to the next.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelex.llm.arrays import lengths_to_offsets, slice_batches
from placelex.llm.chat_template import format_turn, parse_turns, unescape
from placelex.llm.corpus import sanitize_text
from placelex.llm.tokenizing import Encoder, broadcast_tokenizer
from placelex.operators.joins import join_narrow
from placelex.operators.ordering import OrderedRows
from placelex.workspace import materialize_as_table

MAX_TOKENS = 8192
MAX_CONVERSATIONS = 1024
CHUNK_BYTES = 1 << 20
PROMPT_ROLE, TRAINED_ROLE = "user", "assistant"
_TURN_MARKER_BYTES = len("".join(format_turn("", "")))
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 128,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}
_TREE_SCHEMA = """
    tree_id long, token_ids array<int>, position_ids array<long>, loss_weights array<int>,
    nodes array<struct<start: int, end: int, ancestors: array<struct<start: long, end: int>>>>,
    conversations array<struct<conv_id: long, node: int, first_turn: long>>"""
_CONVERSATION_SCHEMA = """
    conv_id long, first_turn long, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string, n_tokens long"""


@dataclass
class _Turn:
    content: tuple[str, str]
    ids: np.ndarray
    is_trained: np.ndarray


@dataclass
class _Conversation:
    conv_id: int
    first_turn: int | None
    first_token: int
    turns: list[_Turn]


@dataclass
class _Node:
    turn: _Turn
    number: int
    start: int
    ancestors: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def visible_to_children(self) -> list[tuple[int, int]]:
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]

    def positions(self) -> np.ndarray:
        return sum(end - start for start, end in self.ancestors) + np.arange(
            len(self.turn.ids)
        )


@dataclass
class _Tree:
    """A training sequence built in depth-first order; ``path`` runs from root to latest leaf."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int, int, int | None]] = field(default_factory=list)

    def _shared(self, turns: list[_Turn]) -> int:
        mismatches = [
            node.turn.content != turn.content for node, turn in zip(self.path, turns)
        ]
        return [*mismatches, True].index(True)

    def has_room(self, conversation: _Conversation, max_tokens: int) -> bool:
        # Turns with different histories cannot be shared, so continuation chunks get their own tree.
        if self.nodes and (conversation.first_token or self.nodes[0].ancestors):
            return False
        turns = conversation.turns
        new_tokens = sum(len(turn.ids) for turn in turns[self._shared(turns) :])
        fits = (
            not self.nodes
            or not new_tokens
            or self.nodes[-1].end + new_tokens <= max_tokens
        )
        return fits and len(self.conversations) < MAX_CONVERSATIONS

    def add(self, conversation: _Conversation) -> None:
        del self.path[self._shared(conversation.turns) :]
        prior_context = (
            [(-conversation.first_token, 0)] if conversation.first_token else []
        )
        for turn in conversation.turns[len(self.path) :]:
            start = self.nodes[-1].end if self.nodes else 0
            ancestors = (
                self.path[-1].visible_to_children() if self.path else prior_context
            )
            self.nodes.append(_Node(turn, len(self.nodes), start, ancestors))
            self.path.append(self.nodes[-1])
        for node in self.path:
            node.uses += 1
        self.conversations.append(
            (conversation.conv_id, self.path[-1].number, conversation.first_turn)
        )

    def row(self) -> dict:
        nodes = self.nodes
        return {
            "tree_id": self.conversations[0][0],
            "token_ids": np.concatenate(
                [node.turn.ids for node in nodes], dtype=np.int32
            ),
            "position_ids": np.concatenate(
                [node.positions() for node in nodes], dtype=np.int64
            ),
            "loss_weights": np.concatenate(
                [node.turn.is_trained * node.uses for node in nodes], dtype=np.int32
            ),
            "nodes": [(node.start, node.end, node.ancestors) for node in nodes],
            "conversations": self.conversations,
        }


def _encode_conversations(
    batch: pa.RecordBatch, encoder: Encoder
) -> Iterator[_Conversation]:
    contents = [
        (turn["role"], turn["text"]) for turn in batch["turns"].flatten().to_pylist()
    ]
    segments = [segment for content in contents for segment in format_turn(*content)]
    token_ids, offsets = encoder.encode(pa.array(segments, pa.string()))
    turns = []
    for index, content in enumerate(contents):
        start, text_start, text_end, end = offsets[3 * index : 3 * index + 4]
        loss_mask = np.zeros(end - start, bool)
        loss_mask[text_start - start : text_end - start] = content[0] == TRAINED_ROLE
        turns.append(_Turn(content, token_ids[start:end], loss_mask))
    bounds = pairwise(lengths_to_offsets(batch["turns"].value_lengths().to_numpy()))
    keys = (
        batch[name].to_pylist() for name in ("conv_id", "first_turn", "first_token")
    )
    return map(_Conversation, *keys, (turns[start:end] for start, end in bounds))


def _build_prefix_trees(
    conversations: Iterable[_Conversation], max_tokens: int
) -> Iterator[_Tree]:
    tree = _Tree()
    for conversation in conversations:
        if not tree.has_room(conversation, max_tokens):
            yield tree
            tree = _Tree()
        tree.add(conversation)
    if tree.nodes:
        yield tree


def _with_token_counts(
    turns: DataFrame, encoder_factory: Callable[[], Encoder]
) -> DataFrame:
    """Add a ``tokens`` column with the token count of each formatted turn."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in slice_batches(batches, "bytes"):
            rows = batch["said"].to_pylist()
            segments = [
                segment
                for row in rows
                for segment in format_turn(row["role"], row["text"])
            ]
            _, offsets = encoder.encode(pa.array(segments, pa.string()))
            yield batch.append_column(
                "tokens", pa.array(np.diff(offsets[::3]), pa.int64())
            )

    return turns.mapInArrow(
        count_tokens, turns.selectExpr("*", "0L AS tokens").schema.toNullable()
    )


def _assign_chunks(turns: DataFrame, piece_bytes: int) -> DataFrame:
    """Add each turn's chunk index (``piece``) and its turn and token offsets in the conversation."""
    # Duplicate rows are interchangeable, so any unique ID can spread them across partitions.
    numbered = turns.withColumn("copy", F.monotonically_increasing_id())
    ordered = OrderedRows.of(numbered, ["conv_id"], ["said", "copy"], rows_per_task=0)
    with_offsets = ordered.with_sum_before(
        place=F.lit(1), before=F.col("bytes"), token=F.col("tokens")
    )
    prompt_start = F.when(F.col("said.role") == PROMPT_ROLE, F.col("before"))
    with_prompts = with_offsets.with_max_before(
        opened=prompt_start, asked=prompt_start + F.col("bytes")
    )
    prev_prompt_start = F.when(
        F.col("before") - F.col("asked") <= piece_bytes, F.col("opened")
    )
    anchored = with_prompts.rows.withColumn(
        "anchor", F.coalesce(prompt_start, prev_prompt_start, "before")
    )
    return anchored.withColumn("piece", F.expr(f"anchor div {piece_bytes}"))


def _group_turns(
    turns: DataFrame, piece_bytes: int, encoder_factory: Callable[[], Encoder]
) -> DataFrame:
    """Return ``(conv_id, first_turn, first_token, turns, bytes)`` per conversation or chunk."""
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    cleaned = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.struct(F.isnull("turn").alias("is_unnumbered"), "turn", role, text).alias(
            "said"
        ),
        (
            F.octet_length(role).cast("long")
            + F.octet_length(text)
            + _TURN_MARKER_BYTES
        ).alias("bytes"),
    )
    total_bytes = F.sum("bytes").alias("bytes")
    sizes = cleaned.groupBy("conv_id").agg(total_bytes)
    oversized_ids = materialize_as_table(
        sizes.where(F.col("bytes") > piece_bytes).select("conv_id")
    )
    assigned = cleaned.selectExpr(
        "*", "bigint(NULL) AS place", "0L AS token", "0L AS piece"
    )
    if not oversized_ids.isEmpty():
        oversized = _with_token_counts(
            join_narrow(cleaned, oversized_ids, "conv_id", "semi"), encoder_factory
        )
        chunked = _assign_chunks(oversized, piece_bytes).select(*assigned.columns)
        assigned = join_narrow(assigned, oversized_ids, "conv_id", "anti").unionByName(
            chunked
        )
    start_offsets = F.min("place").alias("first_turn"), F.min("token").alias(
        "first_token"
    )
    sorted_turns = F.sort_array(F.collect_list("said")).alias("turns")
    return (
        assigned.groupBy("conv_id", "piece")
        .agg(*start_offsets, sorted_turns, total_bytes)
        .drop("piece")
    )


def build_chat_trees(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_TOKENS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one row per training sequence from ``(conv_id, turn, role, text)`` rows.

    - ``token_ids``: the formatted turns in depth-first order, with shared turns included once.
    - ``position_ids``: each token's position within its conversations.
    - ``loss_weights``: for assistant text, the number of conversations sharing it; otherwise 0.
    - ``nodes``: each turn's token range. Its tokens attend to the ranges in ``ancestors`` and
      causally to each other. All end offsets are exclusive.
    - ``conversations``: each conversation's last node. The first one's ID is the ``tree_id``.

    A conversation exceeding ``max_tokens`` produces a longer sequence. One exceeding
    ``piece_bytes`` is split before user turns into chunks of roughly that size, one row per chunk.
    It is split between other turns only after more than ``piece_bytes`` without a user turn. Turns
    are never split or dropped. ``first_turn`` is the number of turns preceding a chunk, or null for
    unsplit conversations. Positions continue across chunks, and an ``ancestors`` range starting at
    ``-n`` covers the conversation's ``n`` tokens in earlier chunks.

    A null role or text is treated as empty. Every row counts as a turn, including duplicates. Rows
    with a null ``turn`` sort last, and ties are broken by role and text. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces empty output.
    """
    encoder_factory = broadcast_tokenizer(turns.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        encoded = (
            conv
            for batch in slice_batches(batches, "bytes")
            for conv in _encode_conversations(batch, encoder)
        )
        for tree in _build_prefix_trees(encoded, max_tokens):
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    turn_hashes = F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
    grouped = _group_turns(turns, piece_bytes, encoder_factory).withColumn(
        "path", turn_hashes
    )
    sort_keys = ("path", "conv_id", "first_turn")
    ordered = grouped.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.drop("path").mapInArrow(build_trees, _TREE_SCHEMA)


def store_chat_trees(trees: DataFrame) -> DataFrame:
    """Materialize ``trees`` as a table that any session can read with little memory.

    Spark decodes up to 4,096 rows of a Parquet row group at once, regardless of row width. That
    many sequences would use over a gigabyte per task, so the row groups are kept small.
    """
    return materialize_as_table(trees, _SMALL_ROW_GROUP_OPTIONS)


def _decode_conversations(tree: pa.StructScalar, encoder: Encoder) -> Iterator[dict]:
    token_ids, weights = (
        tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
    )
    nodes = tree["nodes"].as_py()
    for node_index, conversations in groupby(
        tree["conversations"].as_py(), lambda conv: conv["node"]
    ):
        spans = [*nodes[node_index]["ancestors"], nodes[node_index]]
        indices = np.concatenate(
            [np.arange(max(span["start"], 0), span["end"]) for span in spans]
        )
        formatted = encoder.decode(token_ids[indices].tolist())
        loss_indices = indices[weights[indices] > 0]
        runs = np.split(
            token_ids[loss_indices], np.flatnonzero(np.diff(loss_indices) > 1) + 1
        )
        decoded = {
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": "".join(
                unescape(encoder.decode(run.tolist())) for run in runs
            ),
            "n_tokens": len(indices),
        }
        yield from (conv | decoded for conv in conversations)


def read_conversations(
    trees: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode ``trees`` into one row per conversation or chunk.

    Returns ``(conv_id, first_turn, formatted, turns, loss_text, n_tokens)``. This is the model's
    view of the conversation, decoded from the tokens in the row that its last node attends to.
    ``loss_text`` is the unescaped text of those tokens that have a nonzero loss weight.
    """
    encoder_factory = broadcast_tokenizer(trees.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_SCHEMA))

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in batches:
            for tree in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(
                    list(_decode_conversations(tree, encoder)), schema
                )

    projected = trees.select("token_ids", "loss_weights", "nodes", "conversations")
    return projected.mapInArrow(decode_trees, _CONVERSATION_SCHEMA)
