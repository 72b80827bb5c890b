"""Tests for tokenization and exact token file round trips. The corrupt files are synthetic."""

from __future__ import annotations

import io
import os
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from flatlake.llm import tokens
from flatlake.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from flatlake.llm.token_files import read_token_files, write_token_files
from flatlake.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    create_documents_with_ids,
)


def listed(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize("cached_words", [0, tokens.CACHED_WORDS])
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, plain_ids, monkeypatch, cached_words
):
    monkeypatch.setattr(tokens, "CACHED_WORDS", cached_words)
    rng = Random(1)
    whitespace = [
        chr(code) for code in (0x85, 0xA0, 0x2003, 0x2028, 0x3000, 0x1C, 0x0B)
    ]
    fragments = [
        *"  \n\t\r.,'aZ9é×😀漢\x00`{",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
        *whitespace,
    ]
    encode = vocabulary.encoder(end_id=7)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(500)
        ]
        assert list(map(listed, encode([text.encode() for text in texts]))) == [
            [*plain_ids(text), 7] for text in texts
        ]
    assert list(map(listed, encode([b"", b""]))) == [[7], [7]]
    assert listed(encode([b"a\xff"])[0]) == [
        *plain_ids("a\N{REPLACEMENT CHARACTER}"),
        7,
    ]


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    plain_text_vocab = Vocabulary.load(special_tokens_as_text=True)
    text = b"a <|endoftext|> b"
    assert [
        50256 in listed(vocab.encoder(0)([text])[0])
        for vocab in (vocabulary, plain_text_vocab)
    ] == [True, False]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    word_bpe_vocab = Vocabulary.load(path)
    text = "Some  WORDS, here"
    assert not word_bpe_vocab.splits_at_spaces
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert listed(word_bpe_vocab.encoder(0)([text.encode()])[0]) == [*expected, 0]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_documents_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, plain_ids, end_id
):
    rng = Random(2)
    rows = [
        (-(2**62), "a"),
        (5, "b"),
        (5, "b"),
        (5, "c"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    rows += [(doc_id, generate_text(rng, doc_id % 40)) for doc_id in range(100, 300)]
    write_token_files(
        create_documents_with_ids(spark, [(None, "no id"), *reversed(rows)]),
        f"{tmp_path}/a b",
        vocabulary,
        end_id,
    )

    expected_ids = [[*plain_ids(text), end_id] for _, text in rows]
    starts = accumulate(map(len, expected_ids), initial=0)
    stored_rows = read_token_files(spark, f"{tmp_path}/a b").orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, listed(row.ids)) for row in stored_rows
    ] == [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, expected_ids)
    ]


def test_standard_zstd_reader_returns_all_token_ids_in_order(
    spark, tmp_path, vocabulary, plain_ids
):
    texts = [generate_text(Random(seed), 30) for seed in range(40)]
    write_token_files(create_documents(spark, texts), str(tmp_path), vocabulary, 0)
    compressed = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for text in texts for token_id in [*plain_ids(text), 0]
    ]


def test_only_requested_frames_are_decompressed(spark, tmp_path, vocabulary, plain_ids):
    texts = [generate_text(Random(seed), 30) for seed in range(40)]
    write_token_files(create_documents(spark, texts), str(tmp_path), vocabulary, 0)
    first_file = min(tmp_path.glob("*.zst"))
    first_file.write_bytes(b"junk" + first_file.read_bytes()[4:])

    selected_rows = (
        read_token_files(spark, str(tmp_path), [1, 39, 999]).orderBy("doc_id").collect()
    )
    assert [listed(row.ids) for row in selected_rows] == [
        [*plain_ids(texts[doc_id]), 0] for doc_id in (1, 39)
    ]
    with pytest.raises(PySparkException, match="Document 0 cannot be decompressed"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_bit_flips_and_truncation_never_cause_silent_corruption():
    stream = io.BytesIO()
    encoded_docs = [
        np.arange(start, start + 9, dtype=ID_TYPE).tobytes() for start in (1, 500)
    ]
    writer = FrameWriter(stream, id_bytes=2, level=3)
    for doc_id, ids in enumerate(encoded_docs):
        writer.add(doc_id, ids)
    writer.finish()
    original = stream.getvalue()
    corrupted = [
        original[:offset] + bytes([original[offset] ^ 16]) + original[offset + 1 :]
        for offset in range(len(original))
    ]
    for content in [
        *corrupted,
        *(original[:length] for length in range(len(original))),
    ]:
        try:
            reader = FrameReader(pa.BufferReader(content))
            actual = (
                reader.doc_ids.tolist(),
                reader.starts.tolist(),
                [reader.ids(0), reader.ids(1)],
            )
        except CorruptFileError:
            continue
        assert actual == ([0, 1], [0, 9, 18], encoded_docs)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, vocabulary):
    class FailOnceVocabulary(Vocabulary):
        def encoder(self, end_id):
            return (
                Vocabulary.encoder(self, end_id)
                if TaskContext.get().attemptNumber()
                else lambda texts: 1 / 0
            )

    write_token_files(
        create_documents(spark, "abcdefgh"),
        str(tmp_path),
        FailOnceVocabulary(**vars(vocabulary)),
        0,
    )
    assert (
        len(list(tmp_path.glob("*.zst")))
        == 2 * spark.read.parquet(f"{tmp_path}/manifest").count()
    )
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 16, 2))


def test_handles_empty_input(spark, tmp_path, vocabulary):
    write_token_files(create_documents(spark, []), str(tmp_path), vocabulary, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
