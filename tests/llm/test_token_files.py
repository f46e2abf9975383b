import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lapledger.llm import queries, tokenizing
from lapledger.llm.seekable import DamagedFile, FrameReader
from lapledger.llm.token_files import TokenFiles, TokenFormat, write_tokens
from tests.llm.made_up import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sample_dir, table

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL = TOKENIZERS / queries.TOKENIZER_FILE
TOKENIZER = Tokenizer.from_file(str(BYTE_LEVEL))
FRAGMENTS = [
    *"aZ9 \n\t\r.,'!é語😀\x85\xa0\u2003\u3000\x1c",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(BYTE_LEVEL.read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_reference_tokenizer(encoder, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == list(map(ids_of, texts))


def test_encoding_matches_reference_tokenizer_for_all_two_byte_characters(encoder):
    texts = [
        f"a{chr(code_point)} {chr(code_point)}b{chr(code_point)}\n{chr(code_point)}"
        for code_point in range(0x800)
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_full_cache_does_not_affect_encoding(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_PIECES", 50)
    for seed in range(3):
        assert encoder.encode(pa.array([random_text(seed, 300)]))[0].tolist() == ids_of(
            random_text(seed, 300)
        )


def test_non_byte_level_tokenizer_encodes_whole_texts():
    tokenizer_json = (TOKENIZERS / "word_bpe_49k.json").read_text(encoding="utf-8")
    texts = ["Two  Words.\nMore, 42", ""]
    expected = [
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids.tolist()
        for ids in tokenizing.TextEncoder(tokenizer_json).encode(pa.array(texts))
    ] == expected


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_through_standard_zstd_files(
    spark, tmp_path, end_id, id_type
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text(2, 30_000)),
    ]
    rows += [(doc_id, random_text(doc_id, 40)) for doc_id in range(3, 40)]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", *reversed(rows))
    )
    folder = tmp_path / "token files"
    token_files = write_tokens(
        docs_df, str(folder), TokenFormat(str(BYTE_LEVEL), end_id, tokens_per_file=600)
    )

    token_ids = [[*ids_of(text), end_id] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, token_ids)
    ]
    assert_rows(token_files.read().drop("ids_crc32"), expected)
    part_files = sorted(folder.glob("*.zst"))
    concatenated = io.BytesIO(b"".join(map(Path.read_bytes, part_files)))
    stream = zstandard.ZstdDecompressor().stream_reader(
        concatenated, read_across_frames=True
    )
    assert len(part_files) > 4 and np.frombuffer(
        stream.read(), id_type
    ).tolist() == sum(token_ids, [])


def test_decompresses_only_requested_documents_and_detects_corruption(spark, tmp_path):
    token_format = TokenFormat(str(BYTE_LEVEL), 2)
    token_files = write_tokens(
        create_documents_df(spark, [random_text(0, 200), random_text(1, 200)]),
        str(tmp_path),
        token_format,
    )
    first_file = min(tmp_path.glob("*.zst"))
    # Deliberately corrupt one byte of the first document.
    content = bytearray(first_file.read_bytes())
    content[40] ^= 0xFF
    first_file.write_bytes(content)
    assert_rows(
        token_files.read(table(spark, "doc_id long", (1,), (7,))).select("ids"),
        [([*ids_of(random_text(1, 200)), 2],)],
    )
    with pytest.raises(PythonException, match="DamagedFile"):
        token_files.read().collect()
    with pytest.raises(DamagedFile):
        FrameReader(pa.BufferReader(bytes(content[:-1])))
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, []), str(tmp_path), token_format)


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path))
    assert (
        queries.export_tokens(create_documents_df(spark, []), str(tmp_path)).collect()
        == []
    )


def test_token_export_matches_reference_tokenizer(spark):
    folder = get_sample_dir("sf0.001")
    rows = sorted(
        (row["doc_id"], [*ids_of(row["text"]), 2])
        for row in read_sample_rows(folder, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert_rows(queries.token_export(spark, folder), expected)
