"""Round-trip tests for token files, compared exactly with the reference tokenizer."""

import io
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.compare import run_duckdb_query, collect_row_counts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_test_df, generate_text
from tillhouse.llm import tokenizing
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.token_format import TokenFile, bits_for, pack, write_token_file
from tillhouse.llm.token_output import (
    default_tokenizer,
    export_and_verify,
    packed_token_ids,
    read_manifest,
    read_tokens,
    write_tokens,
)
from tillhouse.llm.tokenizing import TextEncoder

TEXT_FRAGMENTS = [
    *"a é🐾'1.\n\t\r\0\x1f\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer()))


def expected_rows(tokenizer, docs):
    start = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in docs):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_ids_are_packed_lsb_first_at_minimum_bit_width():
    assert list(map(bits_for, [0, 1, 255, 256, 31_999, 50_256])) == [1, 1, 8, 9, 15, 16]
    assert pack(np.array([1, 2, 3, 4, 5, 6, 7, 0]), 3).tolist() == [
        0b11010001,
        0b01011000,
        0b11111,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_arbitrary_id_ranges_round_trip(bits):
    rng = np.random.default_rng(bits)
    sizes = [1, 8, 0, 7, 9, 100]
    buffer = io.BytesIO()
    ids = rng.integers(0, 2**bits, sum(sizes), np.uint32)
    batches = [(np.arange(2), ids[:9], sizes_to_offsets(sizes[:2]))]
    batches.append((np.arange(2, 6), ids[9:], sizes_to_offsets(sizes[2:])))
    write_token_file(buffer, batches, bits)
    token_file = TokenFile(buffer)
    assert (token_file.bits, token_file.doc_ids.tolist()) == (bits, list(range(6)))
    assert token_file.documents(1, 5)[0].tolist() == ids[1:25].tolist()
    for start, end in np.sort(rng.integers(0, len(ids) + 1, (20, 2))):
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(io.BytesIO(buffer.getvalue()[:-1]))


@pytest.mark.parametrize(
    ("name", "plain_specials"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, plain_specials):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    tokenizer_json = default_tokenizer().with_name(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, plain_specials)
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = plain_specials

    @settings(deadline=None, database=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_sample_documents(spark, sample_dir, tokenizer):
    docs = run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents")[1]
    expected = Counter(
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(tokenizer, docs)
    )
    assert collect_row_counts(packed_token_ids(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 50) for n in range(40)),
        generate_text(0, 200_000),
    ]
    docs = [*zip(range(20, -40, -1), texts), (3, "again"), (3, "again")]
    target = tmp_path / "50% of the tokens"
    docs_df = create_test_df(spark, [*docs, (None, "left out")])
    write_tokens(docs_df, str(target), default_tokenizer(), file_text_bytes=300_000)
    # Simulate a partial file left by a failed task.
    (target / "tokens-0000000-lost.bin").write_bytes(b"unfinished")

    assert collect_row_counts(read_tokens(spark, str(target))) == Counter(
        expected_rows(tokenizer, docs)
    )
    manifest = read_manifest(spark, str(target)).orderBy("start").collect()
    token_files = [
        TokenFile(io.BytesIO((target / row.file).read_bytes())) for row in manifest
    ]
    assert len(token_files) > 2 and {file.bits for file in token_files} == {16}
    assert [doc_id for file in token_files for doc_id in file.doc_ids] == sorted(
        doc[0] for doc in docs
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(target), default_tokenizer())


def test_invalid_bytes_are_replaced(spark, tokenizer):
    docs_df = create_test_df(spark, [(1, "")]).withColumn(
        "text", expr("string(X'61FF62')")
    )
    ((*_, ids),) = expected_rows(tokenizer, [(1, "a\ufffdb")])
    assert export_and_verify(docs_df).first().ids_crc32 == zlib.crc32(ids)


def test_empty_input(spark):
    assert export_and_verify(create_test_df(spark, [])).collect() == []
