"""Byte-level BPE tokenization with the ``tokenizers`` library, cached to encode each word once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the splits.
Texts are therefore split where that regex is guaranteed to split, and only pieces missing from the
cache are passed to the library. The output matches the library's and takes under half the time.
"""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from placelex.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

REMEMBERED_IDS = 2_000_000
_PIECES_PER_CALL = 256
_WHITE_SPACE, _PUNCTUATION = b" \t\r\n", b".,;:!?"


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the byte length of each token, indexed by id."""

    definition: str
    token_bytes: np.ndarray

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load and validate a tokenizer file, which only needs to exist on the driver."""
        definition = Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(config[step] for step in ("normalizer", "truncation", "padding"))
            or set("".join(added_tokens).encode()) & set(_WHITE_SPACE + _PUNCTUATION)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token_id: len(token.encode()) for token, token_id in added_tokens.items()
        }
        return cls(
            definition,
            np.array(
                [
                    byte_lengths.get(token_id, 0)
                    for token_id in range(max(byte_lengths) + 1)
                ]
            ),
        )


def _pretokenize_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find splits at text boundaries, at the start of whitespace and at punctuation after a-z."""
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(_WHITE_SPACE)], byte_classes[list(_PUNCTUATION)] = 1, 2
    positions = np.flatnonzero(data[3:] <= max(_PUNCTUATION)) + 3
    byte_class = byte_classes[data[positions]]
    prev_byte = data[positions - 1]
    # Non-ASCII whitespace is encoded in UTF-8 as C2 xx, or as E1, E2 or E3 plus two more bytes.
    maybe_after_space = (
        (prev_byte <= 0x20)
        | (data[positions - 2] == 0xC2)
        | (data[positions - 3] >> 2 == 0xE0 >> 2)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = ((byte_class == 1) & ~maybe_after_space) | (
        (byte_class == 2) & after_letter
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Per-task tokenizer whose cache is cleared once it exceeds ``REMEMBERED_IDS`` token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._token_bytes = vocabulary.token_bytes
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str], byte_lengths: np.ndarray) -> None:
        ids: list[int] = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            chunk = pieces[start : start + _PIECES_PER_CALL]
            ids += self._tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        new_ids = np.array(ids, np.uint32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[new_ids]), np.cumsum(byte_lengths)
        )
        self._numbers.update(
            zip(pieces, range(len(self._numbers), len(self._numbers) + len(ends)))
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, new_ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        data, offsets = flatten_bytes(texts)
        piece_offsets = _pretokenize_offsets(data, offsets)
        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._numbers.get, distinct_pieces, repeat(-1)), np.int64
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._numbers) + np.arange(len(misses))
        self._learn(
            distinct_pieces[misses].tolist(),
            np.diff(flatten_bytes(pieces.dictionary)[1])[misses],
        )

        piece_idx = pieces.indices.to_numpy()
        starts = self._offsets[cache_idx]
        lengths = (self._offsets[cache_idx + 1] - starts)[piece_idx]
        ids = self._ids[concat_ranges(starts[piece_idx], lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, offsets)]

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a factory that creates each task's encoder."""
    # Broadcast plain values, because executors cannot unpickle a class they do not have installed.
    vocab_broadcast = spark.sparkContext.broadcast(astuple(Vocabulary.read(path)))
    return lambda: Encoder(Vocabulary(*vocab_broadcast.value))
