"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary follows every word whose hash is the
minimum of a sliding window. Boundaries depend only on nearby words, so a passage is chunked the same way
regardless of its position or any earlier insertions. Chunks are then matched by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slopewise.llm.corpus import WORD_PATTERN, deduplicate_by_id
from slopewise.llm.steps import map_rows, materialize

GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)
GEAR_SHIFT = 4
"""The 32-bit hash is ``(hash << GEAR_SHIFT) + GEAR_TABLE[byte]``, so it depends only on the last eight bytes."""

GEAR_WORDS = 4
"""Maximum number of words that the eight-byte hash window can overlap."""

DIGEST_WORDS = 8
"""Minimum words per digest. Shorter chunks are hashed with the preceding words to avoid frequent chance matches."""

Span = tuple[int, int]


def dedup_substrings(documents: DataFrame, passage_words: int = 50) -> DataFrame:
    """Return every document with previously seen passages removed, in order of ``doc_id`` and then position.

    Duplicates of at least ``passage_words`` words are always detected, regardless of whitespace, and
    removed except for about one chunk at each end that also contains other text. Duplicates shorter than
    about half that length are never removed. The first occurrence of every chunk is kept.

    Returns ``doc_id``, the new ``text``, ``removed_words``, ``removed_spans`` (end-exclusive character
    offsets in the original text) and ``repeated_words``, which includes first occurrences. Null and empty
    texts are returned unchanged, and long texts are not truncated. Rows are deduplicated with
    ``deduplicate_by_id``, other columns are ignored, and empty input produces an empty result.
    """
    chunker = Chunker(passage_words)
    texts = deduplicate_by_id(documents.select("doc_id", "text")).selectExpr(
        "bigint(doc_id)", "string(text)"
    )

    def chunk_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, *chunker.chunks(text)) for doc_id, text in rows if text)

    schema = "doc_id long, cuts array<int>, digests array<long>"
    chunked = materialize(
        map_rows(texts.selectExpr("doc_id", "binary(text)"), chunk_partition, schema)
    )
    chunks = chunked.selectExpr(
        "doc_id", "cuts", "posexplode(digests) AS (chunk_no, digest)"
    ).selectExpr(
        "doc_id",
        "digest",
        "cuts[chunk_no] AS first_word",
        "cuts[chunk_no + 1] - cuts[chunk_no] AS n_words",
    )
    counts = chunks.groupBy("digest").agg(
        expr("count(*) AS n_chunks"), expr("min(doc_id) AS first_doc")
    )
    duplicates = materialize(counts.where("n_chunks > 1").drop("n_chunks"))
    entry = "struct(first_word, n_words, if(first_doc = doc_id, digest, NULL) AS own_digest)"
    matches = (
        chunks.join(duplicates, "digest")
        .groupBy("doc_id")
        .agg(expr(f"sort_array(collect_list({entry})) AS found"))
    )
    matches = materialize(
        matches.select(
            "doc_id", "found.first_word", "found.n_words", "found.own_digest"
        )
    )
    return map_rows(
        texts.join(matches, "doc_id", "left"),
        lambda rows: (chunker.rewritten(*row) for row in rows),
        "doc_id long, text string, repeated_words long, removed_words long, "
        "removed_spans array<struct<start: int, end: int>>",
    )


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks small enough to detect every duplicate of ``passage_words`` words."""

    passage_words: int

    def __post_init__(self) -> None:
        if self.passage_words < 3 * DIGEST_WORDS:
            raise ValueError(f"passage_words must be at least {3 * DIGEST_WORDS}")

    @property
    def window(self) -> int:
        """Maximum chunk size in words; the mean is about half of this."""
        return self.passage_words // 4

    @property
    def least_run(self) -> int:
        """Minimum words in a run of matching chunks. Exceeds one chunk, so a single digest match is never enough."""
        return self.passage_words - (GEAR_WORDS - 1 + self.window) - (self.window - 1)

    def chunks(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk boundaries as word offsets, from 0 to the word count, and each chunk's digest."""
        normalized = b" ".join([*text.split(), b""])
        data = np.frombuffer(normalized, np.uint8)
        word_ends = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(word_ends) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        is_boundary[_window_minima(gear_hashes(data)[word_ends], self.window) + 1] = (
            True
        )
        bounds = np.flatnonzero(is_boundary)
        offsets = np.append(0, word_ends + 1)
        starts = np.minimum(bounds[:-1], np.maximum(bounds[1:] - DIGEST_WORDS, 0))
        contents = (
            normalized[start:end]
            for start, end in zip(
                offsets[starts].tolist(), offsets[bounds[1:]].tolist()
            )
        )
        return bounds.astype(np.int32), np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64
        ).view(np.int64)

    def rewritten(
        self, doc_id: int, text: str | None, *match_columns: list | None
    ) -> tuple:
        """Build a document's output row from its duplicate chunks' starts, sizes and (if first seen here) digests."""
        repeated, removable, seen = [], [], {None}
        for first_word, n_words, own_digest in zip(
            *(column or () for column in match_columns)
        ):
            repeated.append((first_word, first_word + n_words))
            if own_digest in seen:
                removable.append(repeated[-1])
            seen.add(own_digest)
        removed, char_spans = self._long_runs(removable), []
        if removed:
            offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
                len(text)
            ]
            char_spans = [(offsets[start], offsets[end]) for start, end in removed]
            bounds = [0, *(offset for span in char_spans for offset in span), len(text)]
            text = "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        return (
            doc_id,
            text,
            _total_span_length(self._long_runs(repeated)),
            _total_span_length(removed),
            char_spans,
        )

    def _long_runs(self, chunks: Iterable[Span]) -> list[Span]:
        runs: list[Span] = []
        for start, end in chunks:
            runs.append(
                (runs.pop()[0] if runs and runs[-1][1] == start else start, end)
            )
        return [(start, end) for start, end in runs if end - start >= self.least_run]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash at every byte. Each pass doubles the number of bytes that the sums cover."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width * GEAR_SHIFT < 32:
        hashes[width:] += hashes[:-width] << width * GEAR_SHIFT
        width *= 2
    return hashes


def _window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in every full sliding window, taking the leftmost on ties."""
    minima = values.astype(np.int64) << 31 | np.arange(len(values))
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & (1 << 31) - 1


def _total_span_length(spans: Iterable[Span]) -> int:
    return sum(end - start for start, end in spans)
