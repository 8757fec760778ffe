"""Tests for tokenization, writing flat token files, and counting tokens per document by scanning for EOS tokens."""

import bz2
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from polewright.llm import tokens
from polewright.llm.token_files import (
    count_tokens,
    document_token_counts,
    write_token_files,
)
from polewright.llm.tokens import Encoding, ids_to_bytes, resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    mount_folder,
    generate_text,
    stored,
)
from tests.support import assert_rows_equal, make_dataframe, session_conf

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EOS_TOKEN_ID = 7


def encode_to_lists(encode, texts):
    chunks = encode(pa.array(texts, pa.string()))
    return [
        row.tolist()
        for _, ids, lengths in chunks
        for row in np.split(ids, np.cumsum(lengths)[:-1])
    ]


def reference_document_spans(name, ids, eos_id=EOS_TOKEN_ID):
    rows, start = [], 0
    for position, token in enumerate(ids):
        if token == eos_id:
            rows.append((name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(name, len(rows), start, len(ids) - start, False)] * (
        start < len(ids)
    )


def counted(spark, folder, eos_id=EOS_TOKEN_ID, **options):
    rows = count_tokens(spark, str(folder), eos_id, **options).collect()
    return [(unquote(row.file.rpartition("/")[2]), *row[1:]) for row in rows]


def use_split_conf(spark, min_partitions, batch_size):
    conf = {"files.minPartitionNum": min_partitions, "files.openCostInBytes": 1}
    conf["execution.arrow.maxRecordsPerBatch"] = batch_size
    return session_conf(
        spark, {f"spark.sql.{name}": value for name, value in conf.items()}
    )


@pytest.fixture(scope="module")
def both_ways():
    path = resolve_tokenizer_path(WORDS)
    return Encoding.from_file(
        path, EOS_TOKEN_ID, by_word=True
    ).encoder(), Tokenizer.from_file(path)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aZ's1.ΣİÅé \t\n\r\x0b\x1c\x85\xa0 語😀"), min_size=1)
)
@example(["a <|endoftext|>b <|ENDOFTEXT|>", "", " ", "x" * 5_000])
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    encode, tokenizer = both_ways
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for text in texts
    ]
    assert encode_to_lists(encode, texts) == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.from_regex(tokens._PLAIN_WORD_PATTERN, fullmatch=True), min_size=1))
def test_plain_word_encoding_matches_full_tokenizer(both_ways, words):
    encode, tokenizer = both_ways
    assert encode_to_lists(encode, words) == [
        tokenizer.encode(word, add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for word in words
    ]


def test_case_sensitive_tokenizer_skips_fast_path(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORDS))
    tokenizer.normalizer = None
    tokenizer.save(f"{tmp_path}/cased.json")
    word_encoder, text_encoder = (
        Encoding.from_file(
            f"{tmp_path}/cased.json", EOS_TOKEN_ID, by_word=by_word
        ).encoder()
        for by_word in (True, False)
    )
    assert encode_to_lists(word_encoder, ["Mixed Case, here."]) == encode_to_lists(
        text_encoder, ["Mixed Case, here."]
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(tokens, "WORD_CHUNK_BYTES", 2_000)
    texts = [generate_text(seed % 7, 100) for seed in range(30)]
    word_encoder, text_encoder = (
        Encoding.from_file(
            resolve_tokenizer_path(WORDS), EOS_TOKEN_ID, by_word=by_word
        ).encoder()
        for by_word in (True, False)
    )
    assert encode_to_lists(word_encoder, texts) == encode_to_lists(text_encoder, texts)


def test_per_word_encoding_rejects_tokenizer_with_whitespace_tokens():
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(resolve_tokenizer_path(BYTES), EOS_TOKEN_ID, by_word=True)


def test_raises_when_token_id_overflows_dtype():
    with pytest.raises(OverflowError):
        ids_to_bytes(np.array([70_000]), np.array([1]), "<u2")


@pytest.mark.parametrize(
    ("dtype", "splits", "pieces"),
    [("<u2", 23, 1), ("<u2", 6, 7), (">u4", 1, 10_000), ("<u4", 11, 2)],
)
def test_scan_matches_reference_regardless_of_file_splits(
    spark, tmp_path, dtype, splits, pieces
):
    files = {
        "random.bin": np.random.default_rng(0).integers(0, 12, 400).tolist(),
        "long documents 100%.bin": [1] * 90 + [EOS_TOKEN_ID] + [2] * 120,
        "only ends.bin": [EOS_TOKEN_ID] * 15,
        "no end.bin": [3] * 14,
        # The EOS byte pattern spans two adjacent token IDs here and must not count as a delimiter.
        "misaligned.bin": [EOS_TOKEN_ID << 8, 256, EOS_TOKEN_ID],
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    with use_split_conf(spark, splits, pieces):
        rows = counted(spark, mount_folder(spark, tmp_path), dtype=dtype)
    assert_rows_equal(
        rows,
        [
            row
            for name, ids in files.items()
            for row in reference_document_spans(name, ids)
        ],
    )


@pytest.mark.parametrize(
    ("dtype", "end_id"),
    [("<u4", 0), ("<u2", 0xFFFF), ("<u2", 0xBBEF), ("<u2", 0x0ABF), ("u1", 13)],
)
def test_scan_handles_bom_newline_and_non_text_bytes(spark, tmp_path, dtype, end_id):
    rng = np.random.default_rng(0)
    content = rng.choice(
        np.frombuffer(b"\0\0\0\0\0\xff\xff\xff\r\n\xef\xbb\xbf", np.uint8), 400
    ).tobytes()
    files = {
        "plain": content + bytes(8),
        "marked": b"\xef\xbb\xbf\n" + content,
        "short": b"\xef\xbb\xbf\0",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    with use_split_conf(spark, 9, 1):
        rows = counted(spark, tmp_path, end_id, dtype=dtype)
    ids_by_file = {name: np.frombuffer(data, dtype) for name, data in files.items()}
    assert_rows_equal(
        rows,
        [
            row
            for name in files
            for row in reference_document_spans(name, ids_by_file[name], end_id)
        ],
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\1\0\2")
    with pytest.raises(PySparkException, match="whole ids"):
        counted(spark, tmp_path)


def test_rejects_compressed_file(spark, tmp_path):
    (tmp_path / "ids.bz2").write_bytes(bz2.compress(bytes(range(9)) * 100))
    with pytest.raises(PySparkException, match="is compressed"):
        counted(spark, tmp_path, dtype="u1")


def test_token_ids_and_counts_round_trip_through_files(spark, tmp_path):
    texts = [
        "Hello,\nworld",
        None,
        "",
        "twice",
        "twice",
        "spelled <|endoftext|> out",
        generate_text(1, 30_000),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    eos_id = 50_256
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

    documents = make_documents(spark, texts).withColumn("ids", F.lit(0)).coalesce(1)
    encoding = Encoding.from_file(
        resolve_tokenizer_path(BYTES), eos_id, specials_as_text=True
    )
    write_token_files(documents, encoding, f"{tmp_path}/t")
    (part_file,) = tmp_path.glob("t/part-*")
    assert np.fromfile(part_file, "<u2").tolist() == [
        token for ids in expected for token in (*ids, eos_id)
    ]
    rows = sorted(counted(spark, tmp_path / "t", eos_id))
    assert [row[3] for row in rows] == [len(ids) for ids in expected]


def test_token_counts_map_to_documents_across_multiple_files(spark, data_dir, tmp_path):
    rows = list(
        stored(data_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-4, generate_text(4, 100_000)),
    ]
    make_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(5).withColumn(
        "shard", F.lit("x")
    ).write.parquet(f"{tmp_path}/documents")
    path = resolve_tokenizer_path(WORDS)
    eos_id = 49_407
    folder = f"{mount_folder(spark, tmp_path)}/ids"
    encoding = Encoding.from_file(path, eos_id, by_word=True)
    with use_split_conf(spark, 12, 500):
        doc_locations = write_token_files(
            spark.read.parquet(f"{tmp_path}/documents"), encoding, folder
        )
        counts = document_token_counts(doc_locations, folder, eos_id).select(
            "doc_id", "n_tokens"
        )
    encoded_texts = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    assert_rows_equal(
        counts,
        [
            (doc_id, len(encoded.ids))
            for (doc_id, _), encoded in zip(rows, encoded_texts)
        ],
    )
    with pytest.raises(PySparkException, match="differ"):
        document_token_counts(
            doc_locations.where("position > 0"), folder, eos_id
        ).collect()


def test_empty_input_produces_no_token_counts(spark, tmp_path):
    doc_locations = write_token_files(
        make_documents(spark, []),
        Encoding.from_file(resolve_tokenizer_path(WORDS), EOS_TOKEN_ID),
        f"{tmp_path}/t",
    )
    assert document_token_counts(doc_locations, f"{tmp_path}/t", EOS_TOKEN_ID).isEmpty()
