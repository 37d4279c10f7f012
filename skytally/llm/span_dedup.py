"""Deduplicate passages by hashing sliding windows of sentences."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from skytally.llm.batches import hash_ranges
from skytally.llm.repeats import (
    TextUnits,
    remove_occurrences,
    find_repeat_occurrences,
    map_units,
    filter_duplicate_keys,
)
from skytally.workspace import working_tables

# A sentence ends at a line break, a full-width terminator, or an ASCII terminator followed by whitespace.
_BODY = r"[^.!?。！？\n]*"
_CLOSERS = r"\"'”’»)\]"
_SENTENCE_PATTERN = re.compile(
    rf"(?=\S){_BODY}(?:[.!?]+[{_CLOSERS}]*(?=[^\s.!?{_CLOSERS}]){_BODY})*[.!?。！？]*[{_CLOSERS}]*"
)
_WORD_PATTERN = re.compile(r"(?<!\S)(\S+)\s+(?=\S)")
_RUN_ON_WORDS, _WORDS_PER_CLAUSE = 24, 8


def split_sentences(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each sentence.

    A run-on sentence could hide a whole repeated passage, so each of its clauses counts as a sentence. A clause
    ends at a comma, semicolon or colon, or at a word selected by its hash (content-defined chunking), so the
    boundaries are the same wherever the passage appears.
    """
    for sentence in _SENTENCE_PATTERN.finditer(text):
        start, end = sentence.span()
        if len(sentence[0].split()) > _RUN_ON_WORDS:
            for word in _WORD_PATTERN.finditer(text, start, end):
                if (
                    word[1][-1] in ",;:"
                    or crc32(word[1].encode()) % _WORDS_PER_CLAUSE == 0
                ):
                    yield start, word.end(1)
                    start = word.end()
        yield start, end


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for a span: a run of consecutive sentences too long to repeat by chance.

    A span has at least ``sentences`` sentences and ``words`` words, or ``long_words`` words in fewer sentences.
    """

    sentences: int = 3
    words: int = 16
    long_words: int = 25

    def __post_init__(self):
        if min(self.sentences, self.words, self.long_words) < 1:
            raise ValueError("A span has at least one sentence and one word.")

    def shortest_spans(self, units: TextUnits) -> tuple[np.ndarray, dict]:
        """Return the shortest spans that start and that end at each sentence. These cover every longer span."""
        index = np.arange(len(units.hashes))
        word_offsets = np.r_[0, np.cumsum(units.words)]
        min_ends = [
            np.searchsorted(word_offsets, word_offsets[:-1] + count)
            for count in (self.words, self.long_words)
        ]
        max_starts = [
            np.searchsorted(word_offsets, word_offsets[1:] - count, "right") - 1
            for count in (self.words, self.long_words)
        ]
        ends = np.minimum(np.maximum(index + self.sentences, min_ends[0]), min_ends[1])
        starts = np.maximum(
            np.minimum(index + 1 - self.sentences, max_starts[0]), max_starts[1]
        )
        forward_mask = ends <= units.text_end
        backward_mask = (starts >= units.text_start) & (ends[starts] != index + 1)
        span_starts = np.r_[index[forward_mask], starts[backward_mask]]
        span_ends = np.r_[ends[forward_mask], index[backward_mask] + 1]
        order = np.argsort(span_starts, kind="stable")
        span_starts = span_starts[order]
        span_ends = span_ends[order]
        return span_starts, {
            "last": (span_ends - units.text_start[span_starts]).astype(np.int32),
            "span": hash_ranges(units.hashes, span_starts, span_ends).view(np.int64),
        }


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` exactly those sentences that belong to a span with an earlier occurrence.

    An occurrence is earlier if its document has a smaller ``doc_id``, or if it starts earlier in the same document.
    Whitespace differences are ignored. ``removed_spans`` lists the removed text as code point ranges.

    All rows are returned, and texts of any length are searched in full. Null and empty texts are unchanged,
    and a fully duplicated text becomes empty. Rows with a null id rank last, and ties on id are broken by a
    hash of the text. Rows with the same id and text count as one document and get the same result. Other
    columns pass through unless they share a name with an output column. Empty input gives empty output.
    """
    with working_tables(docs.sparkSession, "span-dedup") as materialize:
        spans = materialize(
            map_units(docs, split_sentences, rule.shortest_spans, "last int, span long")
        )
        repeats = find_repeat_occurrences(
            materialize(filter_duplicate_keys(spans, "span", materialize)),
            ["span"],
            materialize,
        )
        return remove_occurrences(docs, repeats, split_sentences)
