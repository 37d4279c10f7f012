"""Pack tokenized documents into fixed-capacity sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing for the whole corpus is planned on its length histogram,
whose size depends only on the capacity. The cluster then assigns the pieces to the planned slots.
"""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytally.llm.batches import (
    broadcast_model,
    iter_utf8_bytes,
    hash_items,
    positions_within_runs,
    slices,
)
from skytally.llm.lottery import draw, assign_random_ranks
from skytally.llm.rows import unwrap_row, wrap_row
from skytally.operators.skew import lookup_join
from skytally.workspace import materialize_to_parquet

# Encoding of the token ids in the binary column of a piece or sequence.
TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_FIELDS = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_WHITESPACE_PROBE = b" One  two,\n\tthree's 4 e.g.\r\n"
_SEPARATOR, _WORDS_PER_CALL = b" ~ ", 128
_STOP = re.compile(rb"\.(?<=[a-z].)")
_COMMA = re.compile(rb",(?<=[a-z].)")
_WORD_CACHE_BYTES = 40 * 2**20
_SLICE_BYTES, _SLICE_ROWS = 2**20, 10_000


class CachingTokenizer:
    """A tokenizer that caches token ids per word, provided the underlying tokenizer ignores whitespace between words.

    Most words recur, so only the cache misses in each batch are tokenized. The cache stores sorted word hashes,
    each pointing to a range in one array of token ids, which uses a fifth of the memory of a dictionary.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _split_words(_WHITESPACE_PROBE)]
        )
        self._by_word = len(self._separator) == 1 and np.array_equal(
            per_word_ids, self._ids(_WHITESPACE_PROBE)
        )
        self._forget()

    def encode(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if not self._by_word:
            return [self._ids(text) for text in texts]
        words_per_text = [_split_words(text) for text in texts]
        words = list(chain.from_iterable(words_per_text))
        hashes, inverse = np.unique(hash_items(words), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(words))
        if self._hashes.nbytes * 2 + self._known_ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        is_cache_miss = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        self._learn(
            hashes[is_cache_miss],
            [words[index] for index in word_indices[is_cache_miss].tolist()],
        )

        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][inverse]
        lengths = self._lengths[cache_indices][inverse]
        text_ends = np.r_[0, np.cumsum(lengths)][
            np.cumsum([len(text_words) for text_words in words_per_text])
        ]
        return np.split(
            self._known_ids[
                np.repeat(starts, lengths) + positions_within_runs(lengths)
            ],
            text_ends[:-1],
        )

    def _forget(self) -> None:
        self._hashes, self._known_ids = np.empty(0, np.uint64), np.empty(0, TOKEN_DTYPE)
        self._starts = self._lengths = np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        if not words:
            return
        word_batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, lengths = map(
            np.concatenate, zip(*map(self._encode_together, word_batches))
        )
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._starts = np.insert(
            self._starts,
            insert_positions,
            len(self._known_ids) + np.cumsum(lengths) - lengths,
        )
        self._lengths = np.insert(self._lengths, insert_positions, lengths)
        self._known_ids = np.concatenate([self._known_ids, ids])

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and the count per word. Uses one tokenizer call, unless a word contains the separator."""
        ids = self._ids(_SEPARATOR.join([b"", *words, b""]))
        separator_positions = np.flatnonzero(ids == self._separator)
        if len(separator_positions) == len(words) + 1:
            return np.delete(ids, separator_positions), np.diff(separator_positions) - 1
        per_word_ids = [self._ids(word) for word in words]
        return np.concatenate(per_word_ids), np.array(
            [len(word_ids) for word_ids in per_word_ids]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)


def _split_words(text: bytes) -> list[bytes]:
    """Split text into words, separating trailing periods and commas so there are fewer distinct words to cache."""
    return _COMMA.sub(b" ,", _STOP.sub(b" .", text)).split()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    A null or empty text produces only the end id. Every row is treated as a separate document, even if it is a
    duplicate or has no id. Other columns are dropped, and an empty table produces no pieces.
    """
    broadcast_tokenizer = broadcast_model(
        docs.sparkSession, CachingTokenizer(tokenizer_path)
    )
    end_token = np.array([end_id], TOKEN_DTYPE)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in slices(batches, "text", _SLICE_BYTES, _SLICE_ROWS):
            pieces = []
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(),
                broadcast_tokenizer.value.encode(iter_utf8_bytes(batch["text"])),
            ):
                ids = np.concatenate([text_ids, end_token])
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece_ids = ids[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids),
                            piece_ids.tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_FIELDS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity; any other length raises
    ``ValueError``. Pieces of equal length are assigned in order of a hash of ``doc_id`` and ``piece``, so the result
    does not depend on the partitioning; duplicates of that key are ordered arbitrarily. Other columns pass
    through, unless their names collide with the output columns. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    wrapped = materialize_to_parquet(
        wrap_row(
            pieces, length=F.col("length").cast("long"), draw=draw("doc_id", "piece")
        ),
        "pieces",
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = wrapped.groupBy(length.alias("length")).count().toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy()] = histogram["count"].to_numpy()
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}.")

    ranked = assign_random_ranks(
        wrapped, ["length"], wrapped, spark.createDataFrame(histogram)
    )
    slot = F.col("number") - F.col("first_number")
    placements = lookup_join(
        ranked, spark.createDataFrame(_plan_placements(counts)), ["length"]
    )
    return unwrap_row(
        placements.filter(
            (slot >= 0) & (slot < F.col("per_sequence") * F.col("sequences"))
        ),
        sequence_id=F.col("first_sequence") + F.floor(slot / F.col("per_sequence")),
        offset=F.col("first_offset") + slot % F.col("per_sequence") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids`` in offset order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Pack ``counts[n]`` items of each length ``n`` into bins of capacity ``len(counts) - 1``.

    Each bin is filled greedily with the longest item that fits. If it then has several items and free space, its
    shortest item is swapped for the best-fitting pair of unpacked items, provided the pair fills more of the bin.
    Yields each bin pattern (item counts by length) and the number of consecutive bins that use it. Each pattern at
    least halves the remaining count of some length, so there are few patterns even for very many items.
    """
    remaining = counts.copy()
    while remaining.any():
        available = remaining.copy()
        free_space = len(remaining) - 1
        shortest = 0
        while len(fitting_lengths := np.flatnonzero(available[: free_space + 1])):
            shortest = fitting_lengths[-1]
            num_packed = min(available[shortest], free_space // shortest)
            available[shortest] -= num_packed
            free_space -= num_packed * shortest
        pair = (
            _find_best_fit_pair(available, free_space + shortest)
            if free_space and (remaining - available).sum() > 1
            else []
        )
        if swapped := sum(pair) > shortest:
            np.subtract.at(available, pair, 1)
        pattern = remaining - available
        pattern[shortest] -= swapped
        lengths = np.flatnonzero(pattern)[::-1]
        num_bins = 1 + int((available[lengths] // pattern[lengths]).min())
        remaining -= num_bins * pattern
        yield dict(zip(lengths.tolist(), pattern[lengths].tolist())), num_bins


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths with the largest sum that fits. Ties go to the most even pair, to conserve short items."""
    lengths = np.flatnonzero(counts[:free_space])
    partner_indices = (
        np.searchsorted(
            lengths,
            np.minimum(free_space - lengths, lengths - (counts[lengths] == 1)),
            "right",
        )
        - 1
    )
    longer = lengths[partner_indices >= 0]
    shorter = lengths[partner_indices[partner_indices >= 0]]
    if not len(longer):
        return []
    best = np.argmax(longer + shorter)
    return [longer[best], shorter[best]]


def _plan_placements(counts: np.ndarray) -> pa.Table:
    """Return one row per bin pattern and length, mapping a range of piece ranks to sequences and offsets."""
    plan = []
    assigned_counts = np.zeros_like(counts)
    first_sequence = 0
    for pattern, num_bins in best_two_fit(counts):
        offset = 0
        for length, count in pattern.items():
            plan.append(
                (
                    length,
                    assigned_counts[length],
                    count,
                    num_bins,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += count * num_bins
            offset += count * length
        first_sequence += num_bins
    column_names = [
        "length",
        "first_number",
        "per_sequence",
        "sequences",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(plan, np.int64).reshape(-1, len(column_names)).T), column_names
    )
