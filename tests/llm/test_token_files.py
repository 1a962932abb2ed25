import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placelex.llm import simple8b, tokenizing
from placelex.llm.arrays import lengths_to_offsets
from placelex.llm.token_files import (
    END_ID,
    decode_token_range,
    read_token_files,
    write_token_files,
)
from placelex.llm.tokenizing import Encoder, Vocabulary, default_tokenizer_file
from tests.llm.texts import documents, make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000.,!?'<|aZ7é€語😀",
    "  ",
    "'s",
    "'re",
    " the",
]
RUNS = st.tuples(st.integers(0, 64), st.integers(0, 130), st.integers(0, 9))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.read())


@given(st.lists(st.lists(RUNS, max_size=4), min_size=1, max_size=4))
@settings(deadline=None)
def test_each_block_decodes_independently(blocks):
    def generate_values(bits: int, count: int, seed: int) -> list[int]:
        return (
            np.random.default_rng(seed)
            .integers(2**bits, size=count, dtype=np.uint64)
            .tolist()
        )

    values = [
        [value for run in block for value in generate_values(*run)] for block in blocks
    ]
    flat_values = np.array(sum(values, []), np.uint64)
    words, offsets = simple8b.encode(
        flat_values, lengths_to_offsets([len(block) for block in values])
    )
    assert simple8b.decode(words).tolist() == flat_values.tolist()
    for index, block in enumerate(values):
        assert (
            simple8b.decode(words[offsets[index] : offsets[index + 1]]).tolist()
            == block
        )


@pytest.mark.parametrize(
    "values, words",
    [
        ([0] * 120, 1),
        ([1] * 60, 1),
        ([2**15 - 1] * 4, 1),
        ([2**15] * 4, 2),
        ([2**64 - 1], 2),
    ],
)
def test_simple8b_packs_maximum_values_per_word(values, words):
    packed, _ = simple8b.encode(np.array(values, np.uint64), np.array([0, len(values)]))
    assert len(packed) == words


@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
            "".join
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(library, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 100)
    for text in (generate_text(n, 200) for n in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == library(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(
            str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
        )


def test_tokenizer_broadcast_does_not_require_placelex_on_executors(spark, monkeypatch):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    tokenizing.broadcast_tokenizer(spark, None)
    assert broadcast_values and b"placelex" not in pickle.dumps(broadcast_values)


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, library, output):
    rows = [
        (n * 37 % 200, generate_text(n, n), None) for n in range(200)
    ] + make_edge_case_rows()
    rows += [(77, "said again", None)] * 100
    write_token_files(documents(spark, rows), output)

    actual = read_token_files(spark, output).orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    expected = [(doc_id, [*library(text), END_ID]) for doc_id, text, _ in rows]
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)
    doc_ids = [doc_id for doc_id, _ in decoded]
    assert doc_ids == [*sorted(doc_ids[:-1]), None]
    assert [row.start for row in actual] == lengths_to_offsets(
        [len(ids) for _, ids in decoded]
    )[:-1].tolist()

    files = sorted(Path(output, "tokens").glob("*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [row["doc_id"] for row in stored_rows] == doc_ids
    longest_doc, ids = stored_rows[-2], decoded[-2][1]
    for start, end in [
        (0, 1),
        (255, 257),
        (5000, 6024),
        (len(ids) - 3, len(ids) + 999),
    ]:
        token_slice = decode_token_range(
            longest_doc["words"], longest_doc["blocks"], start, end
        )
        assert token_slice.tolist() == ids[start:end]


def test_empty_input_produces_empty_token_stream(spark, output):
    write_token_files(documents(spark, []), output)
    assert read_token_files(spark, output).collect() == []
