"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of lines, the line with the smallest hash is selected as a fingerprint. Identical windows
select the same line, so any repeat at least one window long is guaranteed to share a fingerprint with its original,
even though only about two in ``window + 1`` lines are compared. Shorter repeats need a second pass over every line.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    hash_ranges,
    to_list_array,
    positions_within_runs,
    find_key_runs,
)
from skytally.llm.repeats import (
    TextUnits,
    remove_occurrences,
    find_repeat_occurrences,
    map_units,
    filter_duplicate_keys,
)
from skytally.llm.rows import DOCUMENT_KEY
from skytally.operators.columns import union_by_name
from skytally.operators.skew import salted_join
from skytally.workspace import Materializer, working_tables

_LINE_PATTERN = re.compile(r"^[^\S\n]*\S.*", re.MULTILINE)


@dataclass(frozen=True)
class ShortRepeatRule:
    """Criteria for treating a repeat shorter than one window as a true duplicate rather than a coincidence.

    A repeat qualifies if it has at least ``min_words`` words in total, occurs in at least ``min_documents``
    documents, or is an entire document that duplicates another entire document.
    """

    min_words: int = 5
    min_documents: int = 10


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, short: ShortRepeatRule | None = None
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_lines`` lines that duplicates an earlier run.

    Shorter duplicate runs are removed only if they satisfy ``short``. "Earlier" means in a document with a
    smaller ``doc_id``, or starting earlier in the same document. Blank lines and whitespace differences are
    ignored. ``removed_spans`` lists the removed text as code point ranges.

    All rows are returned, and texts are searched in full regardless of length. Null and empty texts are
    unchanged, and a fully duplicated text becomes empty. Rows with a null id sort last, and rows with the same
    id are ordered by text hash. Rows with the same id and text count as one document and get the same result.
    Other columns pass through unless their names collide with the output columns. Empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    with working_tables(docs.sparkSession, "line-dedup") as materialize:
        fingerprints = map_units(
            docs,
            _find_line_spans,
            partial(_winnow, window=min_lines),
            "fingerprint long, context array<long>",
        )
        matches = filter_duplicate_keys(
            materialize(fingerprints), "fingerprint", materialize
        )
        repeats = find_repeat_occurrences(
            materialize(_extend_matches(matches, min_lines)),
            ["fingerprint", "run"],
            materialize,
        )
        if short and min_lines > 1:
            repeat_dfs = [
                repeats,
                _find_short_repeats(docs, min_lines, short, materialize),
            ]
            repeats = union_by_name(
                df.select(*DOCUMENT_KEY, "first", "last") for df in repeat_dfs
            )
        return remove_occurrences(docs, repeats, _find_line_spans)


def _find_line_spans(text: str) -> list[tuple[int, int]]:
    return [line.span() for line in _LINE_PATTERN.finditer(text)]


def _winnow(lines: TextUnits, window: int) -> tuple[np.ndarray, dict]:
    """Return each fingerprint with its ``context``, the line hashes of all windows that selected it."""
    hashes = lines.hashes.view(np.int64)
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= lines.text_end)
    reversed_windows = starts[:, None] + np.arange(window)[::-1]
    min_positions = starts + window - 1 - np.argmin(hashes[reversed_windows], axis=1)
    first_windows, window_counts = find_key_runs(min_positions)
    lengths = window_counts + window - 1
    context = hashes[
        np.repeat(starts[first_windows], lengths) + positions_within_runs(lengths)
    ]
    return starts[first_windows], {
        "fingerprint": hashes[min_positions[first_windows]],
        "context": to_list_array(context, lengths),
    }


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Explode each matched line into one row per full window in its context.

    Windows with the same hash are the same run, so no pairwise comparison is needed. A longer run appears as
    a chain of overlapping windows, which are merged during removal.
    """
    shifted = matches.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("context") - window))
    )
    first_line = F.col("first") + F.col("shift")
    run_hash = F.xxhash64(F.slice("context", F.col("shift") + 1, window))
    return shifted.select(
        *DOCUMENT_KEY,
        "fingerprint",
        run_hash.alias("run"),
        first_line.alias("first"),
        (first_line + window).alias("last")
    )


def _find_short_repeats(
    docs: DataFrame, window: int, rule: ShortRepeatRule, materialize: Materializer
) -> DataFrame:
    """Return all but the first occurrence of each run that is shorter than ``window`` and satisfies ``rule``."""
    extract_runs = partial(_extract_short_runs, window=window, min_words=rule.min_words)
    occurrences = materialize(
        map_units(
            docs,
            _find_line_spans,
            extract_runs,
            "size int, run long, distinctive boolean",
        )
    )
    location = F.struct(*DOCUMENT_KEY, "first")
    # Most lines are unique. Filtering them out first avoids shuffling their document keys.
    matches = materialize(filter_duplicate_keys(occurrences, "run", materialize))
    run_stats = matches.groupBy("run").agg(
        F.min(location).alias("earliest"),
        F.count("*").alias("count"),
        F.count_distinct(*DOCUMENT_KEY).alias("documents"),
        F.bool_or("distinctive").alias("distinctive"),
    )
    qualifying_runs = run_stats.filter(
        F.col("distinctive") | (F.col("documents") >= rule.min_documents)
    )
    joined = salted_join(
        matches,
        materialize(qualifying_runs.select("run", "earliest", "count")),
        ["run"],
        "count",
        location,
    )
    return joined.filter(location != F.col("earliest")).withColumn(
        "last", F.col("first") + F.col("size")
    )


def _extract_short_runs(
    lines: TextUnits, window: int, min_words: int
) -> tuple[np.ndarray, dict]:
    """Extract runs shorter than ``window``. A ``distinctive`` run counts as a duplicate even if it repeats only once."""
    runs, positions = [], np.arange(len(lines.hashes))
    for size in range(1, window):
        starts = np.flatnonzero(positions + size <= lines.text_end)
        hashes = hash_ranges(lines.hashes, starts, starts + size)
        word_counts = lines.words[starts[:, None] + np.arange(size)]
        has_min_words = word_counts.sum(axis=1) >= min_words
        # Any other multi-line run that satisfies the rule is removed line by line.
        should_emit = (size == 1) | (
            has_min_words & (word_counts.min(axis=1) < min_words)
        )
        is_full_doc = (lines.text_end - lines.text_start)[starts] == size
        runs.append(
            (
                starts[should_emit],
                np.full(should_emit.sum(), size, np.int32),
                hashes[should_emit],
                has_min_words[should_emit],
            )
        )
        # Invert the hash of a full document so that it only matches other full documents.
        runs.append(
            (
                starts[is_full_doc],
                np.full(is_full_doc.sum(), size, np.int32),
                ~hashes[is_full_doc],
                is_full_doc[is_full_doc],
            )
        )
    starts, sizes, hashes, distinctive = map(np.concatenate, zip(*runs))
    return starts, {
        "size": sizes,
        "run": hashes.view(np.int64),
        "distinctive": distinctive,
    }
