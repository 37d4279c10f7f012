import random

import pytest

import corpus_pipeline
from skytally.llm.queries import read_table
from skytally.workspace import materialize_to_parquet
from tests.llm.corpora import (
    assert_columns_preserved,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(scope="module")
def tables(spark, small_archive):
    """Return the input and each stage's output for a corpus with injected rows whose IDs start at 1000."""
    docs_df = read_table(spark, small_archive, "documents")
    rng = random.Random(0)
    english_words = [
        word
        for row in docs_df.filter("lang = 'en'").collect()
        for word in row.text.split()
        if word.isalpha()
    ]
    long_text, suffix, *lines = (
        " ".join(rng.choices(english_words, k=count))
        for count in (30_000, 40, 30, 30, 30)
    )
    passage = "\n".join(lines)
    texts = [
        None,
        "",
        "1234 5678",
        passage,
        passage,
        f"{passage}\n{suffix}",
        long_text,
        long_text + " the",
    ]
    injected_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(texts, 1000)
    ]
    injected_rows += [injected_rows[3], (None, lines[0], "en", "src0", 1)]
    injected_rows += [
        (None, " ".join(rng.choices(english_words, k=35)), "en", "src0", 1)
    ]
    current_df = with_clashing_columns(
        docs_df.union(spark.createDataFrame(injected_rows, docs_df.schema)),
        "score",
        "removed_spans",
    )
    stage_dfs = {"input": current_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = current_df = materialize_to_parquet(
            stage(spark, current_df, small_archive), name
        )
    return stage_dfs


def collect_injected_ids(df):
    return sorted(row.doc_id for row in df.filter("doc_id >= 1000").collect())


def test_all_stages_except_last_preserve_input_columns(tables):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tables[name].dtypes == tables["input"].dtypes
        assert_columns_preserved(tables[name].collect())


def test_language_id_drops_unidentified_text_and_keeps_prose(tables):
    assert collect_injected_ids(tables["language_id"]) == [
        1003,
        1003,
        1004,
        1005,
        1006,
        1007,
    ]
    assert (
        tables["language_id"].filter("doc_id < 1000").count()
        >= 0.98 * tables["input"].filter("doc_id < 1000").count()
    )


def test_line_dedup_removes_duplicate_lines(tables):
    assert collect_injected_ids(tables["line_dedup"]) == [1003, 1003, 1005, 1006, 1007]
    deduplicated_doc = tables["line_dedup"].filter("doc_id = 1005").first()
    assert len(
        split_words(deduplicated_doc.text)
    ) == 40 and deduplicated_doc.n_chars == len(deduplicated_doc.text)


def test_line_dedup_drops_document_with_only_a_duplicate_line(tables):
    for name, expected_word_counts in [("language_id", [30, 35]), ("line_dedup", [35])]:
        assert (
            sorted(
                len(split_words(row.text))
                for row in tables[name].filter("doc_id IS NULL").collect()
            )
            == expected_word_counts
        )


def test_jaccard_join_keeps_one_document_per_duplicate_cluster(tables):
    assert collect_injected_ids(tables["jaccard_join"]) == [1003, 1005, 1006]
    assert tables["jaccard_join"].filter("doc_id IS NULL").count() == 1


def test_source_mix_preserves_corpus_size_and_every_copy_is_packed(tables):
    input_rows, mixed_rows = (
        tables[name].collect() for name in ("jaccard_join", "source_mix")
    )
    assert set(mixed_rows) < set(input_rows) and len(set(mixed_rows)) < len(mixed_rows)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (input_rows, mixed_rows)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.15)
    assert tables["packing"].filter("piece = 0").count() == len(mixed_rows)


def test_empty_corpus_returns_no_rows(spark, small_archive, tmp_path):
    read_table(spark, small_archive, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
