import random
from collections import Counter

import pytest

from skytally.llm.line_dedup import ShortRepeatRule, remove_repeated_lines
from skytally.llm.queries import read_table, without_repeated_lines
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    with_clashing_columns,
    remove_spans,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings


def normalized_lines(text):
    return [" ".join(split_words(line)) for line in text.split("\n") if line.strip()]


def find_short_repeats(texts):
    """Return, per document, the indices of lines in one- or two-line repeats that are unlikely to be coincidental."""
    lines_by_doc = {
        doc_id: tuple(normalized_lines(text)) for doc_id, text in sorted(texts.items())
    }
    ngrams_by_doc = {
        doc_id: [
            (start, lines[start : start + size])
            for size in (1, 2)
            for start in range(len(lines) - size + 1)
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    doc_frequency = Counter(
        ngram
        for doc_ngrams in ngrams_by_doc.values()
        for ngram in {ngram for _, ngram in doc_ngrams}
    )
    seen_ngrams = set()
    seen_docs = set()
    repeated_indices = {}
    for doc_id, lines in lines_by_doc.items():
        repeated_indices[doc_id] = (
            set(range(len(lines))) if lines in seen_docs else set()
        )
        seen_docs.add(lines)
        for start, ngram in ngrams_by_doc[doc_id]:
            if ngram in seen_ngrams and (
                len(split_words(" ".join(ngram))) >= 5 or doc_frequency[ngram] >= 10
            ):
                repeated_indices[doc_id].update(range(start, start + len(ngram)))
            seen_ngrams.add(ngram)
    return repeated_indices


def assert_matches_brute_force(cleaned_df, texts, min_lines, extra_removals=None):
    seen = set()
    rows_by_id = {row.doc_id: row for row in cleaned_df.collect()}
    assert rows_by_id.keys() == texts.keys() and any(
        row.removed_spans for row in rows_by_id.values()
    )
    for doc_id, text in sorted(texts.items()):
        lines, repeated_indices = normalized_lines(text), set(
            extra_removals[doc_id] if extra_removals else ()
        )
        for start in range(len(lines) - min_lines + 1):
            if (ngram := tuple(lines[start : start + min_lines])) in seen:
                repeated_indices.update(range(start, start + min_lines))
            seen.add(ngram)
        assert normalized_lines(rows_by_id[doc_id].text) == [
            line for i, line in enumerate(lines) if i not in repeated_indices
        ]
        assert rows_by_id[doc_id].text == remove_spans(
            text, rows_by_id[doc_id].removed_spans
        )


@pytest.mark.parametrize("min_lines, kinds", [(1, 2000), (3, 14), (6, 4)])
def test_removes_only_later_occurrences_of_repeated_lines(spark, min_lines, kinds):
    rng = random.Random(min_lines)
    texts = {
        n: "\n".join(f"é{rng.randrange(kinds)}" for _ in range(rng.randrange(25)))
        for n in range(150)
    }
    texts |= {n: f"own {n}\n" + "\n".join("abcdefg") for n in range(150, 450)}
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_brute_force(
            remove_repeated_lines(documents(spark, texts.items()), min_lines),
            texts,
            min_lines,
        )


def test_edge_case_rows(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (2, "x\na\r\n\n  b\nc\n  indented", "x\n  indented"),
        (3, "a\nb\nonly two", "a\nb\nonly two"),
        (4, "last\nb\nc\nd\n", "last\n"),
        (5, "again\n" * 50_000, "again\n"),
        (6, None, None),
        (7, "", ""),
        (8, " \n", " \n"),
        (None, "a\nb\nc", ""),
    ]
    docs = spark.createDataFrame(cases, "doc_id long, text string, expected string")
    actual = remove_repeated_lines(
        with_clashing_columns(docs, "removed_spans", "cuts")
    ).collect()
    assert len(actual) == len(cases) and [row.text for row in actual] == [
        row.expected for row in actual
    ]
    assert_columns_preserved(actual)
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_short_repeat_rule_removes_long_or_frequent_lines_and_keeps_coincidental_matches(
    spark, tmp_path
):
    # All texts, including the boilerplate notice, are synthetic.
    original = "one two three four five\nsix seven eight\nnine ten\nend"
    cases = [
        (1, original, original),
        (1, original, original),
        (2, "one  two three four five", ""),
        (3, "x\none two three four five\ny", "x\ny"),
        (4, "six seven eight\n\nnine ten\nz", "z"),
        (5, "nine ten\nend", "nine ten\nend"),
        (6, "nine ten\nend", ""),
        (7, "a b c d e\nbetween\na b c d e", "a b c d e\nbetween"),
        (8, None, None),
        (9, " \n", " \n"),
        (10, lyrics := "\n".join(f"verse {n}\nla la" for n in range(12)), lyrics),
        (100, "Read more\nown 100", "Read more\nown 100"),
        *[(n, f"Read more\nown {n}", f"own {n}") for n in range(101, 110)],
        *[
            (n, f"a b c d\nown {n}", f"a b c d\nown {n}")
            for n in [200, *range(200, 209)]
        ],
        (None, "one two three four five", ""),
    ]
    spark.createDataFrame(
        cases, "doc_id long, text string, expected string"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, LARGE_SCALE_CONF):
        actual = without_repeated_lines(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        (doc_id, text) for doc_id, _, text in cases
    )
    null_text_df = remove_repeated_lines(
        documents(spark, [(1, None)]), short=ShortRepeatRule()
    )
    assert null_text_df.collect() == [(1, None, [])]


def test_corpus_matches_brute_force(spark, medium_archive):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, medium_archive, "documents").collect()
    }
    assert_matches_brute_force(
        without_repeated_lines(spark, medium_archive),
        texts,
        3,
        find_short_repeats(texts),
    )
