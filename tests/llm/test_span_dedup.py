import random

from skytally.llm.queries import read_table, without_repeated_spans
from skytally.llm.span_dedup import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_words,
    with_clashing_columns,
    remove_spans,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings


def extract_sentences(text):
    return [text[start:end] for start, end in split_sentences(text)]


def assert_matches_brute_force(cleaned_df, texts, rule):
    seen = set()
    rows_by_id = {row.doc_id: row for row in cleaned_df.collect()}
    assert rows_by_id.keys() == texts.keys() and any(
        row.removed_spans for row in rows_by_id.values()
    )
    for doc_id, text in sorted(texts.items()):
        sentences, repeated_indices = [
            tuple(split_words(sentence)) for sentence in extract_sentences(text)
        ], set()
        for start in range(len(sentences)):
            for end in range(
                start + 1, min(start + rule.long_words, len(sentences)) + 1
            ):
                span = tuple(sentences[start:end])
                word_count = sum(map(len, span))
                if word_count >= rule.long_words or (
                    len(span) >= rule.sentences and word_count >= rule.words
                ):
                    repeated_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        expected_words = [
            word
            for i, sentence in enumerate(sentences)
            if i not in repeated_indices
            for word in sentence
        ]
        assert split_words(rows_by_id[doc_id].text) == expected_words
        assert rows_by_id[doc_id].text == remove_spans(
            text, rows_by_id[doc_id].removed_spans
        )


def test_sentence_boundaries():
    text = 'See a.b/c, 3.5 km. "Why?!" Wait... (Yes.)\nNo stop\n晴れ。雨！ end'
    expected = [
        "See a.b/c, 3.5 km.",
        '"Why?!"',
        "Wait...",
        "(Yes.)",
        "No stop",
        "晴れ。",
        "雨！",
        "end",
    ]
    assert extract_sentences(text) == expected


def test_removes_only_later_occurrences_of_repeated_spans(spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, words=9, long_words=15)
    sentence_pool = [
        " ".join([f"é{i}"] * length) + "."
        for i, length in enumerate([1, 1, 1, 2, 2, 3, 3, 4, 5, 8, 8, 15])
    ]
    texts = {
        n: "".join(
            rng.choice(sentence_pool) + rng.choice(" \n")
            for _ in range(rng.randrange(20))
        )
        for n in range(100)
    }
    texts |= {
        n: f"Own {n}. One two three. Four five six! Seven eight nine? No. Last {n}"
        for n in range(100, 400)
    }
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_brute_force(
            remove_repeated_spans(documents(spark, texts.items()), rule), texts, rule
        )


def test_detects_repeated_passages_in_unpunctuated_text(spark):
    rng = random.Random(1)
    passages = [random_words(rng, 100) for _ in range(20)]
    texts = [
        " ".join([*random_words(rng, 40), *passage, *random_words(rng, 40)])
        for passage in passages * 2
    ]
    actual = remove_repeated_spans(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id for row in actual if row.removed_spans} == set(range(20, 40))


def test_edge_case_rows(spark):
    cases = [
        (1, "A b. C d. E f.", "A b. C d. E f."),
        (1, "A b. C d. E f.", "A b. C d. E f."),
        (2, "😀 Before. A  b.\nC d.\n\nAfter.", "😀 Before.\n\nAfter."),
        (3, "C d. E f. Rest.", "Rest."),
        (4, "A b. Alone is too short.", "A b. Alone is too short."),
        (5, "Over again. " * 50_000, "Over again. "),
        (6, None, None),
        (7, "", ""),
        (None, "A b. C d.", ""),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(cases, "doc_id long, text string, expected string"),
        "span",
    )
    actual = remove_repeated_spans(docs, SpanRule(sentences=2, words=4)).collect()
    assert len(actual) == len(cases) and [row.text for row in actual] == [
        row.expected for row in actual
    ]
    assert_columns_preserved(actual)
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_corpus_matches_brute_force(spark, small_archive):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_archive, "documents").collect()
    }
    assert_matches_brute_force(
        without_repeated_spans(spark, small_archive), texts, SpanRule()
    )
