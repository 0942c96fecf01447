"""Tests for the encoder and token files against the reference tokenizer."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daybook.llm import queries, tokens
from daybook.llm.token_files import read_token_files, write_token_files
from daybook.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.frames import read_rows, collect_rows, without_coalescing


def compute_expected_token_ids(texts, end_id, tokenizer_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 300_000)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0   　",
        " ",
        " ",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'",
        "'T",
    ]
    fragments += [*"ab.,!-_09é¿я日😀\x00́", "the", "Hello", "<|endoftext|>"]
    rng = random.Random(0)
    encoder = Encoder(get_tokenizer_path(name))
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1), 7)
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == compute_expected_token_ids(texts, 7, name)


def test_sample_round_trip(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    actual = collect_by_doc_id(queries.token_file_round_trip(spark, sample_dir))
    offset = 0
    for doc, ids in zip(
        docs, compute_expected_token_ids([doc["text"] for doc in docs], 2), strict=True
    ):
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert list(actual.pop(doc["doc_id"]).values()) == [
            doc["doc_id"],
            offset,
            len(ids),
            checksum,
        ]
        offset += len(ids)
    assert not actual


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_part_files_are_flat_arrays_with_contiguous_offsets(
    spark, tmp_path, end_id, id_type
):
    texts = [generate_text(seed, seed) for seed in range(200)]
    output_dir = tmp_path / "token files"
    with without_coalescing(spark):
        manifest = collect_rows(
            write_token_files(
                documents(spark, texts), str(output_dir), get_tokenizer_path(), end_id
            )
        )
    assert len(manifest) > 1
    expected, ids, offsets = compute_expected_token_ids(texts, end_id), [], []
    for part in sorted(manifest, key=lambda part: part["part"]):
        assert part["doc_base"] == len(offsets)
        ids += np.memmap(output_dir / f"{part['name']}.ids", id_type, "r").tolist()
        offsets += (
            part["token_base"]
            + np.memmap(output_dir / f"{part['name']}.offsets", "<u8", "r")[:-1]
        ).tolist()
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:])] == expected

    # Orphan files from failed tasks are not in the manifest, so the reader must ignore them.
    (output_dir / "tokens-000000-lost.ids").write_bytes(os.urandom(10))
    assert [
        row["start"]
        for _, row in sorted(
            collect_by_doc_id(read_token_files(spark, str(output_dir))).items()
        )
    ] == offsets
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, texts), str(output_dir), get_tokenizer_path(), end_id
        )


def test_edge_case_rows(spark, tmp_path):
    write_token_files(
        create_edge_case_documents(spark), str(tmp_path), get_tokenizer_path(), 2
    )
    actual = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["position"],
    )
    assert [row["doc_id"] for row in actual] == list(EDGE_CASE_TEXTS)
    assert [
        unpack_token_ids(row["ids"]) for row in actual
    ] == compute_expected_token_ids(EDGE_CASE_TEXTS.values(), 2)


def test_empty_table_and_only_empty_texts(spark, tmp_path):
    assert write_token_files(
        create_empty_documents(spark), f"{tmp_path}/none", get_tokenizer_path(), 2
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()
    write_token_files(
        documents(spark, [None, ""]), f"{tmp_path}/blank", get_tokenizer_path(), 2
    )
    assert [
        unpack_token_ids(row["ids"])
        for row in collect_rows(read_token_files(spark, f"{tmp_path}/blank"))
    ] == [[2], [2]]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, tmp_path):
    # Build synthetic text that contains an invalid UTF-8 sequence.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "concat('a ', string(unhex(concat('F', id))), ' b') AS text"
    )
    write_token_files(docs_df, str(tmp_path), get_tokenizer_path(), 2)
    assert [
        unpack_token_ids(read_token_files(spark, str(tmp_path)).first().ids)
    ] == compute_expected_token_ids(["a \ufffd b"], 2)
