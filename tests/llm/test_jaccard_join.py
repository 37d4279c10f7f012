import random
from fractions import Fraction
from itertools import combinations

import pytest

from skytally.llm import jaccard_join
from skytally.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from skytally.llm.queries import read_table, similar_documents
from tests.llm.corpora import (
    assert_columns_preserved,
    reference_connected_components,
    documents,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, settings


def make_shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_jaccard_join(texts, threshold, shingle_size):
    shingles = {
        doc_id: make_shingles(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }
    edges = {}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        union = len(shingles[left]) + len(shingles[right]) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union:
            edges[left, right] = overlap / union
    components = reference_connected_components(shingles, edges)
    return edges, [
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    ]


def make_near_duplicates(seed, vocab_size):
    """Generate chains of near-duplicates, many close to the threshold, plus one large group of exact duplicates."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, rng.choice([1, 3, 8, 20, 60, 150]), vocab_size)
        for _ in range(40)
    ]
    for _ in range(360):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = random_words(
                rng, rng.randrange(3), vocab_size
            )
        texts.append(words)
    texts += [texts[0]] * 150
    rng.shuffle(texts)
    return {i - 20: " ".join(words) for i, words in enumerate(texts)}


@pytest.mark.parametrize(
    "threshold, size, vocabulary", [(0.85, 4, 5000), (0.6, 1, 120)]
)
def test_similarity_classes_match_brute_force(spark, threshold, size, vocabulary):
    texts = make_near_duplicates(size, vocabulary)
    with settings(spark, LARGE_SCALE_CONF):
        classes_df = similarity_classes(
            documents(spark, texts.items()), threshold, size
        )
    assert_rows_equal(classes_df, brute_force_jaccard_join(texts, threshold, size)[1])


def test_block_join_emits_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_ENTRIES", 4)
    texts = make_near_duplicates(7, 300)
    edges, _ = brute_force_jaccard_join(texts, 0.7, 2)
    canonical_ids = reference_connected_components(
        texts, [pair for pair, jaccard in edges.items() if jaccard == 1]
    )
    result = similar_pairs(documents(spark, texts.items()), 0.7, 2)
    assert_rows_equal(
        result.members,
        [member for member in canonical_ids.items() if member[0] != member[1]],
    )
    assert_rows_equal(
        result.pairs,
        [
            (a, b, jaccard)
            for (a, b), jaccard in edges.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_edge_case_rows(spark):
    unique_words = [f"n{i}" for i in range(60_000)]
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two Words", 1, 4),
        (5, "two\x0b\twords ", 1, 4),
        (5, "two\x0b\twords ", 1, 4),
        (6, "Été", 1, 6),
        (7, "été", 1, 7),
        (None, "two words", 1, None),
        (10, " ".join(unique_words[:23]), 20, 10),
        (11, " ".join(unique_words[:20]), 17, 10),
        (12, " ".join(unique_words[4:23]), 16, 12),
        (20, " ".join(unique_words), 59_997, 20),
        (21, " ".join(unique_words[5000:]), 54_997, 20),
        (22, " ".join(unique_words[:45_000]), 44_997, 22),
    ]
    docs = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "size", "component_id"
    )
    assert_rows_equal(
        similarity_classes(docs, 0.85, 4), [(case[0], *case[2:]) for case in cases]
    )
    deduped_df = drop_near_duplicates(docs, 0.85, 4)
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, None, 10, 12, 20, 22)],
    )
    assert deduped_df.columns == docs.columns
    assert_columns_preserved(deduped_df.collect())


def test_empty_input(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


def test_corpus_matches_brute_force(spark, small_archive):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_archive, "documents").collect()
    }
    assert_rows_equal(
        similar_documents(spark, small_archive),
        brute_force_jaccard_join(texts, 0.85, 4)[1],
    )
