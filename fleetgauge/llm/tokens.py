"""Tokenize texts without truncation, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    slice_batches,
)
from fleetgauge.llm.frames import limit_batch_bytes, text_or_empty

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 5 << 20
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def prepare_tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select doc_id and binary text, treating null text as empty and replacing invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )


class SharedTokenizer:
    """A tokenizer that is broadcast to executors, so its file only needs to exist on the driver.

    The path defaults to ``DEFAULT_TOKENIZER`` in the directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        limit_batch_bytes(spark)
        tokenizer_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_file.read_text("utf-8")}
        )

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize ``prepare_tokenizer_input`` batches, appending ``end_id`` to each text.

        Yields tuples of doc_ids, concatenated token ids and per-document token counts.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingWordEncoder(worker_state["definition"])
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            token_ids, offsets = worker_state["encoder"].encode(batch["text"])
            yield batch["doc_id"], np.insert(token_ids, offsets[1:], end_id), np.diff(
                offsets
            ) + 1


class CachingWordEncoder:
    """An encoder that caches token ids per distinct word, with output identical to tokenizing whole texts.

    A byte-level tokenizer never merges across certain boundaries, such as between a letter and a following space.
    Texts are split at those boundaries and each word's token ids are cached. Other tokenizer types bypass the cache
    and encode each text whole.
    """

    def __init__(self, definition: str, max_remembered_bytes: int = _MAX_CACHE_BYTES):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on each core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_plain_byte_level(json.loads(definition))
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        self._id_type = np.min_scalar_type(max(token_lengths))
        self._max_remembered_bytes = max_remembered_bytes
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a binary array of UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if not self._wordwise:
            return self._encode_whole(texts)
        data, text_offsets = unpack_binary_array(texts)
        is_split_point = _is_safe_split_point(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, word_offsets = unpack_binary_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        token_ids = id_bytes.view(self._id_type)
        return (
            token_ids.astype(TOKEN_DTYPE),
            word_offsets[np.searchsorted(split_points, text_offsets)]
            // token_ids.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any misses. ``words`` must be distinct."""
        if self._words.nbytes + self._word_ids.nbytes > self._max_remembered_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            midpoint = len(self._words) // 2
            self._words, self._word_ids = (
                self._words[:midpoint],
                self._word_ids[:midpoint],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(miss_indices := np.flatnonzero(cache_indices < 0)):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(words.take(miss_indices))]
            )
            self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where safe to reduce tokenizer calls.

        Word boundaries in the output are recovered from the tokens' byte lengths.
        """
        data, offsets = unpack_binary_array(words)
        is_chunk_boundary = ~_is_safe_split_point(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        token_ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_chunk_boundary])
        )
        return to_binary_array(
            token_ids.astype(self._id_type),
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), TOKEN_DTYPE
        ), lengths_to_offsets([len(token_ids) for token_ids in ids_per_text])


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and maps each byte to one character."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _is_safe_split_point(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the byte-level regex always splits, regardless of context.

    These lie between a visible character and a space or line feed, and between an ASCII letter and a period or comma.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    is_visible[1:] |= (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )  # U+00C0 to U+07FF contains no whitespace.
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_split_point[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_split_point
