"""Shared helpers for line and sentence deduplication: find repeated occurrences and remove them from the texts.

A *unit* is a line or a sentence. An *occurrence* is a row with a document key and a range of that document's
units, from ``first`` (inclusive) to ``last`` (exclusive).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import iter_utf8_bytes, hash_items, find_key_runs, slices
from skytally.llm.rows import DOCUMENT_KEY, document_key, unwrap_row, wrap_row
from skytally.operators.skew import salted_join
from skytally.workspace import Materializer, materialize_to_parquet

# Returns the start and end offsets of each unit in a text. Units must be separated by whitespace only.
TextSplitter = Callable[[str], Iterable[tuple[int, int]]]

_SLICE_BYTES, _SLICE_ROWS = 4 * 2**20, 10_000
_CLEANED_SCHEMA = "text string, spans array<struct<start: int, end: int>>"
_CLEANED_FIELDS = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


class TextUnits:
    """The units of a batch of texts, flattened into one sequence. Whitespace is normalized before hashing.

    For each unit, stores its hash, its word count, the row index of its text, and the start and end of that
    text's units in the sequence.
    """

    def __init__(self, texts: pa.Array, splitter: TextSplitter):
        decoded = (text.decode(errors="replace") for text in iter_utf8_bytes(texts))
        units_per_text = [
            [text[start:end] for start, end in splitter(text)] for text in decoded
        ]
        normalized_units = [
            b" ".join(unit.encode().split())
            for unit in chain.from_iterable(units_per_text)
        ]
        unit_counts = np.array([len(units) for units in units_per_text], np.int64)
        self.hashes = hash_items(normalized_units)
        self.words = np.array(
            [unit.count(b" ") + 1 for unit in normalized_units], np.int64
        )
        self.row = np.repeat(np.arange(len(units_per_text)), unit_counts)
        self.text_end = np.cumsum(unit_counts)[self.row]
        self.text_start = self.text_end - unit_counts[self.row]


def map_units(
    docs: DataFrame,
    splitter: TextSplitter,
    extract_fn: Callable[[TextUnits], tuple[np.ndarray, dict]],
    schema: str,
) -> DataFrame:
    """Return the document key, ``first`` and the ``schema`` columns for each unit that ``extract_fn`` selects."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES, _SLICE_ROWS):
            units = TextUnits(batch["text"], splitter)
            indices, columns = extract_fn(units)
            key_columns = {
                name: batch[name].take(units.row[indices]) for name in DOCUMENT_KEY
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "first": (indices - units.text_start[indices]).astype(np.int32),
                    **columns,
                }
            )

    texts = docs.select(
        "text", *[column.alias(name) for name, column in document_key().items()]
    )
    return texts.mapInArrow(
        process_batches, f"doc long, digest long, first int, {schema}"
    )


def filter_duplicate_keys(
    df: DataFrame, key: str, materialize: Materializer
) -> DataFrame:
    """Return the rows of a materialized ``df`` whose key occurs more than once. Counting shuffles only the keys."""
    duplicate_keys = materialize(df.groupBy(key).count().filter(F.col("count") > 1))
    return salted_join(
        df, duplicate_keys, [key], "count", F.struct(*DOCUMENT_KEY, "first")
    ).drop("count")


def find_repeat_occurrences(
    occurrences: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Return the materialized occurrences except the earliest per key, ranked by document and then position."""
    position = F.struct(*DOCUMENT_KEY, "first")
    key_stats = occurrences.groupBy(*keys).agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    matched = salted_join(
        occurrences,
        materialize(key_stats.filter(F.col("count") > 1)),
        keys,
        "count",
        position,
    )
    return matched.filter(position != F.col("earliest"))


def remove_occurrences(
    docs: DataFrame, occurrences: DataFrame, splitter: TextSplitter
) -> DataFrame:
    """Remove the occurrences from ``text`` and add ``removed_spans``, as code point ranges of the original text."""
    unit_ranges = F.collect_set(F.array("first", "last")).alias("cuts")
    removals = materialize_to_parquet(
        occurrences.groupBy(*DOCUMENT_KEY).agg(unit_ranges), "cuts"
    )

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, ranges_per_text: pa.Array) -> pa.Array:
        results = [
            (
                _remove_unit_ranges(
                    text.decode(errors="replace"),
                    ranges.values.flatten().to_numpy(),
                    splitter,
                )
                if text
                else None
            )
            for text, ranges in zip(iter_utf8_bytes(texts), ranges_per_text)
        ]
        return pa.array(results, _CLEANED_FIELDS)

    # Never broadcast the removals: they grow with the corpus, and their file size far understates their size in memory.
    joined = wrap_row(docs, **document_key()).join(
        removals.hint("merge"), DOCUMENT_KEY, "left"
    )
    # Texts with nothing to remove are passed to the UDF as null, so they stay in the JVM.
    result = joined.withColumn(
        "cleaned",
        clean_texts(F.when(F.col("cuts").isNotNull(), F.col("row.text")), "cuts"),
    )
    return unwrap_row(
        result,
        text=F.coalesce("cleaned.text", "row.text"),
        removed_spans=F.coalesce("cleaned.spans", F.array()),
    )


def _remove_unit_ranges(
    text: str, bounds: np.ndarray, splitter: TextSplitter
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the units in each (first, last) pair of ``bounds``, along with the whitespace on one side.

    The side with more line breaks is kept. At the start or end of the text, the outer whitespace is kept.
    """
    units = list(splitter(text))
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(units) + 1)
        for indices in (bounds[::2], bounds[1::2])
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    starts, lengths = find_key_runs(is_removed)
    spans = []
    for first, last in zip(
        starts[is_removed[starts]].tolist(),
        (starts + lengths)[is_removed[starts]].tolist(),
    ):
        start, end = units[first][0], units[last - 1][1]
        prev_end = units[first - 1][1] if first else start
        next_start = units[last][0] if last < len(units) else end
        if last == len(units) or (
            first
            and text.count("\n", end, next_start) > text.count("\n", prev_end, start)
        ):
            spans.append((prev_end, end))
        else:
            spans.append((start, next_start))
    offsets = [0, *chain.from_iterable(spans), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2])),
        spans,
    )
