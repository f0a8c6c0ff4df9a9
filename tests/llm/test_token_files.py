"""Tests for patched frame-of-reference (PFOR) blocks and the token file format built on them."""

from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlebook.llm.common.arrays import list_array
from settlebook.llm.common.vocabulary import tokenizer_file
from settlebook.llm.jobs import WORD_TOKENIZER
from settlebook.llm.patched_blocks import BLOCK_SIZE, pack, unpack
from settlebook.llm.token_files import TokenFile, read_token_files, write_token_files
from settlebook.llm.word_encoder import WordEncoder
from settlebook.sources.task_files import open_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    CountingFile,
    documents,
    random_text,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 200)), min_size=1, max_size=6
    ),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pack_unpack_round_trip(runs, percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.integers(0, 1 << bits, count) for bits, count in runs])
    assert (unpack(*pack(values, percentile))[: len(values)] == values).all()


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(2 * BLOCK_SIZE) % 8
    values[[5, 77]] = 2**32 - 1
    data, offsets = pack(values)
    header_bytes = 7
    bit_plane_bytes = 3 * BLOCK_SIZE // 8
    patch_bytes = 2 * (1 + 4)
    assert offsets.tolist() == [0, header_bytes + bit_plane_bytes + patch_bytes]
    assert data[:header_bytes].tobytes() == (1_000_000).to_bytes(4, "little") + bytes(
        [3, 2, 4]
    )
    assert (unpack(data[offsets[1] :], offsets[:1]) == values[BLOCK_SIZE:]).all()
    assert len(pack(np.full(BLOCK_SIZE, 9))[0]) == header_bytes


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_encoder_matches_full_text_tokenization(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text()
    encoder = WordEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list_array(*encoder.encode(pa.array(texts, pa.binary()))).to_pylist()
            == expected
        )

    assert_matches_reference(
        [
            *EDGE_CASE_TEXTS[1:],
            *(f"a{chr(n)}B{chr(n)}. {chr(n)} x,{chr(n)}" for n in range(0x3100)),
        ]
    )
    assert_matches_reference(
        [
            chr(letter) + chr(mark)
            for letter in range(65, 91)
            for mark in range(0x300, 0x370)
        ]
    )
    text_strategy = st.text(max_size=30) | st.text("aT'sÉßÿ×.,!1 \n\u0308", max_size=30)
    settings(max_examples=300, deadline=None)(
        given(st.lists(text_strategy, max_size=3))(assert_matches_reference)
    )()


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rng = Random(1)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 200_000),
        *(random_text(rng, rng.randrange(90)) for _ in range(200)),
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts))
    rows = [
        (None, "first"),
        *sorted(zip(doc_ids, texts)),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    shuffled = rng.sample(rows, len(rows))
    docs_df = documents(
        spark, [text for _, text in shuffled], [doc_id for doc_id, _ in shuffled]
    )

    reference = Tokenizer.from_file(tokenizer_path)
    encoded = [
        reference.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    *offsets, total_tokens = accumulate(map(len, encoded), initial=0)
    assert (
        write_token_files(
            with_conflicting_columns(docs_df), str(tmp_path), tokenizer_path, 1
        )
        == total_tokens
    )
    stored_rows = (
        read_token_files(spark, str(tmp_path), split_tokens=1000)
        .orderBy("start")
        .collect()
    )
    assert list(map(tuple, stored_rows)) == list(
        zip((doc_id for doc_id, _ in rows), offsets, encoded)
    )

    paths = sorted(tmp_path.glob("*.tokens"))
    assert (
        len(paths) > 1
        and sum(path.stat().st_size for path in paths) < 2.2 * total_tokens
    )
    with open_file(str(paths[0])) as file:
        assert (
            TokenFile(file).tokens(127, 300).tolist() == sum(encoded[:40], [])[127:300]
        )


def test_skewed_doc_id_is_split_across_files_in_order(spark, tmp_path):
    doc_ids = [*range(-300, 300), *[0] * 3000]
    docs_df = documents(spark, ["a " * (i % 500) for i in range(len(doc_ids))], doc_ids)
    write_token_files(docs_df, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 1)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = docs_df.orderBy("doc_id", F.xxhash64("text")).collect()
    assert [
        (row.doc_id, "a " * (len(row.token_ids) - 1)) for row in stored_rows
    ] == expected
    for path in tmp_path.glob("*.tokens"):
        with open_file(str(path)) as file:
            assert TokenFile(file).n_documents < len(doc_ids) / 4


def test_range_lookup_avoids_full_index_scan(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    docs_df = documents(spark, ["a"] * 20_000)
    write_token_files(docs_df, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 1)
    with open_file(str(next(tmp_path.glob("*.tokens")))) as file:
        token_file = TokenFile(counting_file := CountingFile(file))
        entries, bounds = token_file.documents(1001, 1006)
        assert entries["doc_id"].tolist() == [501, 502] and bounds.tolist() == [
            1002,
            1004,
            1006,
        ]
        assert counting_file.fetched < 1000
        assert not len(token_file.documents(39_999, 50_000)[0])


def test_handles_empty_input_and_rejects_truncated_file(spark, tmp_path):
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 1) == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    # Simulate a file truncated before its footer.
    (tmp_path / "cut.tokens").write_bytes(bytes(100))
    with open_file(str(tmp_path / "cut.tokens")) as file, pytest.raises(ValueError):
        TokenFile(file)
