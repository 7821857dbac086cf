"""Shuffle-free byte-pair encoding (BPE) and decoding that exactly matches the tokenizers library.

The vocabulary is serialized with the task closure, so only the driver needs the tokenizer file.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slopewise.llm.prefix_encoder import PrefixEncoder
from slopewise.llm.vocabulary import PreTokenizer, Vocabulary

MAX_BATCH_BYTES = 2 << 20
"""Approximate size limit for the slice of an Arrow batch processed at a time."""

PIECE_CACHE_SIZE = 1 << 18


def encode(documents: DataFrame, tokenizer_file: str, with_decoded: bool = False) -> DataFrame:
    """Tokenize each row of ``documents``, returning ``doc_id`` and the token ``ids`` of its full text.

    No tokens are added, and there is no truncation or padding. Special tokens that appear in the text
    map to their ids. ``with_decoded`` adds a ``decoded`` column, matching ``decode``, in the same pass.

    Null or empty text yields no token ids. Runtime is linear in text length, even for one long word.
    Null and duplicate ``doc_id`` values are preserved, other columns are ignored, and empty input
    yields empty output.
    """
    encoder, decoder = _load_codec(str(tokenizer_file), os.stat(tokenizer_file).st_mtime_ns)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ids = encoder.ids(batch["text"].to_pylist())
            extra_columns = {"decoded": decoder.texts(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | extra_columns)

    texts = documents.selectExpr("bigint(doc_id)", "nvl(string(text), '') AS text")
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>" + (", decoded string" if with_decoded else ""))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and the ``decoded`` text.

    If the tokenizer file has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Row handling
    is the same as in ``encode``.
    """
    _, decoder = _load_codec(str(tokenizer_file), os.stat(tokenizer_file).st_mtime_ns)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoder.texts(batch["ids"])})

    ids = encoded.selectExpr("bigint(doc_id)", "nvl(cast(ids AS array<int>), array()) AS ids")
    return ids.mapInArrow(decode_batches, "doc_id long, decoded string")


class Encoder:
    """Batch encoder that caches the token ids of each distinct pre-tokenized piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter, self._prefixes = PreTokenizer(vocabulary), PrefixEncoder(vocabulary)
        self._special_ids = vocabulary.special_ids
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})")
        self._known: dict[str | int, bytes] = {}

    def ids(self, texts: list[str]) -> pa.ListArray:
        if not 0 < len(self._known) <= PIECE_CACHE_SIZE:
            self._known = {token_id: array("i", [token_id]).tobytes() for token_id in self._special_ids.values()}
        pretokenized, cache = [self._pieces(text) for text in texts], self._known
        misses = sorted(set().union(*pretokenized).difference(cache))
        cache.update(zip(misses, (array("i", ids).tobytes() for ids in self._prefixes.encodings(map(str.encode, misses)))))
        id_buffers = [b"".join(map(cache.__getitem__, pieces)) for pieces in pretokenized]
        return pa.array([np.frombuffer(ids, np.int32) for ids in id_buffers], pa.list_(pa.int32()))

    def _pieces(self, text: str) -> list[str | int]:
        """Pre-tokenize ``text``, replacing each special token with its id."""
        first, *rest = self._special.split(text)
        pieces: list[str | int] = self._splitter.pieces(first)
        for special_token, segment in zip(rest[::2], rest[1::2]):
            pieces += self._special_ids[special_token], *self._splitter.pieces(segment)
        return pieces


class Decoder:
    """Batch decoder that resolves all token ids in one vectorized lookup."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_bytes = vocabulary.spellings()
        self._spellings = pa.array(token_bytes, pa.binary())
        self._is_token = np.array([False, *(token is not None for token in token_bytes), False])
        self._separator = b"" if vocabulary.decodes_bytes else b" "

    def texts(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids, offsets = id_lists.flatten().fill_null(-1).to_numpy(), id_lists.offsets.to_numpy()
        valid_idx = np.flatnonzero(self._is_token.take(ids + 1, mode="clip"))
        tokens = pa.ListArray.from_arrays(valid_idx.searchsorted(offsets - offsets[0]), self._spellings.take(ids[valid_idx]))
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=2)
def _load_codec(path: str, _modified_at: int) -> tuple[Encoder, Decoder]:
    vocabulary = Vocabulary(path)
    return Encoder(vocabulary), Decoder(vocabulary)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = max(1, batch.num_rows * MAX_BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)
