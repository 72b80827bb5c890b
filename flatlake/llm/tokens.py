"""Tokenize full texts. Each sequence of token ids is packed into one binary value as little-endian uint32."""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flatlake.llm.arrays import sizes_to_offsets

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Number of words whose token ids each encoder caches (about 70 MB).
CACHED_WORDS = 400_000

# The tokenizer is fastest on inputs that fit in the CPU cache.
WORD_BATCH_SIZE = 128

EncodeFn = Callable[[Sequence[bytes]], list[bytes]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so that executors do not need a local copy."""

    definition: str
    n_ids: int
    splits_at_spaces: bool
    special_tokens_as_text: bool

    @classmethod
    def load(
        cls, path: str | None = None, special_tokens_as_text: bool = False
    ) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        As in that library, special token strings are encoded as special tokens unless ``special_tokens_as_text`` is set.
        """
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            definition,
            n_ids,
            _splits_at_spaces(json.loads(definition)),
            special_tokens_as_text,
        )

    def shared_encoder(self, spark: SparkSession, end_id: int) -> EncodeFn:
        """Return an ``encoder`` for use in tasks. Each Python worker builds it once and reuses its word cache."""
        # Workers cache the value of a broadcast variable across tasks.
        worker_cache = spark.sparkContext.broadcast([])

        def encode(texts: Sequence[bytes]) -> list[bytes]:
            if not worker_cache.value:
                worker_cache.value.append(self.encoder(end_id))
            return worker_cache.value[0](texts)

        return encode

    def encoder(self, end_id: int) -> EncodeFn:
        """Return a function that tokenizes UTF-8 texts and appends ``end_id`` to each. No other token is added."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_tokens_as_text

        def encode_full_texts(texts: Sequence[bytes]) -> list[bytes]:
            encodings = tokenizer.encode_batch_fast(
                [text.decode() for text in texts], add_special_tokens=False
            )
            return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

        encode = _WordEncoder(tokenizer) if self.splits_at_spaces else encode_full_texts
        end_token = np.array(end_id, ID_TYPE).tobytes()
        return lambda texts: [
            ids + end_token for ids in encode([_repair_utf8(text) for text in texts])
        ]


def _repair_utf8(text: bytes) -> bytes:
    """Replace invalid UTF-8 sequences, which Spark strings may contain, with U+FFFD."""
    return text if text.isascii() else text.decode(errors="replace").encode()


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, in which no token spans a word and its trailing whitespace."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


class _WordEncoder:
    """Encodes each distinct word once, producing the same ids as full-text encoding several times faster."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(lengths) + 1, np.int64)
        self._token_bytes[list(lengths)] = list(lengths.values())

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        word_offsets = _find_word_boundaries(
            np.frombuffer(joined, np.uint8), text_offsets
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
        )
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        _, offsets, ids = (
            pa.array(self._ids_of(distinct_words), pa.large_binary())
            .take(dict_array.indices)
            .buffers()
        )
        output_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            ids[start:end].to_pybytes()
            for start, end in itertools.pairwise(output_offsets)
        ]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        cached = list(map(self._known.get, words))
        misses = [word for word, ids in zip(words, cached, strict=True) if ids is None]
        encoded = self._encode(misses) if misses else []
        # Frequent words appear early, so a full cache needs no eviction.
        if len(self._known) < CACHED_WORDS:
            self._known.update(zip(misses, encoded, strict=True))
        encoded_iter = iter(encoded)
        return [ids or next(encoded_iter) for ids in cached]

    def _encode(self, words: list[str]) -> list[bytes]:
        batches = [
            words[start : start + WORD_BATCH_SIZE]
            for start in range(0, len(words), WORD_BATCH_SIZE)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )
        word_offsets = sizes_to_offsets([len(word.encode()) for word in words])
        output_offsets = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
            * ID_TYPE.itemsize
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in itertools.pairwise(output_offsets)]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: text boundaries, whitespace after a word, a comma or period after a letter."""
    ends_non_space = (data > 0x20) & (data < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
