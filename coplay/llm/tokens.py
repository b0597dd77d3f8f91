"""Document tokenization and splitting into chunks of token ids."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from coplay.llm.words import select_texts_for_udf

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_BYTES = 4
MAX_CACHE_BYTES = 64 << 20

LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
TRAILING_PUNCTUATION = ".,;:!?"


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids that match the tokenizer's output.

    A vocabulary with an end-of-word suffix has no whitespace token, so a text's ids are the
    concatenated ids of its words. Each word can then be encoded once and cached, which is many times
    faster than tokenizing every text. Uncached words of plain letters go directly to the tokenizer's
    model. This fast path is enabled only if it matches the tokenizer on a probe text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._marks = {
            mark: self._tokenize(mark) for mark in ("", *TRAILING_PUNCTUATION)
        }
        self._spelling = {}
        if word_suffix := getattr(self._model, "end_of_word_suffix", None):
            for letter in LATIN_LETTERS:
                tokens = self._tokenizer.encode(letter, add_special_tokens=False).tokens
                normalized, *rest = "".join(tokens).split(word_suffix)
                if rest == [""]:
                    self._spelling[ord(letter)] = normalized
        self._letters = frozenset(map(chr, self._spelling))
        probe_text = " \t\n\v\f\r".join(
            f"A{letter}b{letter}{mark}"
            for letter in LATIN_LETTERS
            for mark in self._marks
        )
        self._by_word = bool(word_suffix) and self._encode_words(
            pa.array([probe_text])
        ) == [self._tokenize(probe_text)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Null texts are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._encode_words(texts)
            if self._by_word
            else list(map(self._tokenize, _decode_texts(texts)))
        )

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        # Build the hash table from the batch's words and probe it with the larger cache to keep it small.
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(map(self._encode_word, _decode_texts(new_words)), pa.binary()),
            ]
        )
        # Frequent words are seen first, so a full cache stops growing instead of evicting entries.
        if self._words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        ids_per_word = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(cache_indices).take(words.indices)
        )
        return pc.binary_join(ids_per_word, b"").to_pylist()

    def _encode_word(self, word: str) -> bytes:
        letters = word.rstrip(TRAILING_PUNCTUATION)
        punctuation_ids = self._marks.get(word[len(letters) :])
        if punctuation_ids is None or not self._letters.issuperset(letters):
            return self._tokenize(word)
        return (
            _pack_token_ids(
                [
                    token.id
                    for token in self._model.tokenize(letters.translate(self._spelling))
                ]
            )
            + punctuation_ids
        )

    def _tokenize(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def tokenize_and_split(
    docs: DataFrame,
    max_tokens: int,
    tokenizer_file: str | Path | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of ``max_tokens``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset
    in the document), ``length`` and ``ids`` as little-endian unsigned 32-bit integers. Only a
    document's last chunk can be shorter. A null or empty text yields only ``end_id``. Every input row
    is treated as a document, even if its id is null or duplicated. Other columns are not read.

    The tokenizer file, by default :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``, is read on the
    driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        # The broadcast value lives as long as the Python worker, so later tasks reuse the encoder's cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TokenEncoder(
                broadcast_state.value["definition"]
            )
        encoded = broadcast_state.value["encoder"].encode(batch["text"])
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            (ids + end_bytes for ids in encoded),
            strict=True,
        ):
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_tokens)
            ):
                chunk_ids = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                yield doc_id, chunk_index, start, len(chunk_ids) // ID_BYTES, chunk_ids

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(zip(*iter_chunks(batch), strict=True)), schema=schema
            )
            pa.default_memory_pool().release_unused()

    return select_texts_for_udf(docs).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
