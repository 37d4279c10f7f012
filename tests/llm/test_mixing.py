import math
import random
from collections import Counter

import pytest

from skytally.llm.mixing import (
    balance_sources,
    list_sources,
    mix_sources,
    allocate_budget,
)
from skytally.llm.queries import read_table, source_mix
from tests.llm.corpora import (
    assert_columns_preserved,
    with_clashing_columns,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 2, "plain": 2, "tiny": 2, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 400 + ["plain"] * 150 + [None] * 150 + ["tiny"] * 3 + ["unnamed"] * 5
    )
    rows = [
        (doc_id, source, "w " * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "hot", "the\tsame\nrow\xa0again")] * 600
    rows += [
        (None, "plain", "no id"),
        (-2, "plain", None),
        (-3, "plain", ""),
        (-4, "hot", "w " * 3000),
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "stratum", "name"
    )


@pytest.fixture(scope="module")
def balanced(docs):
    return balance_sources(docs, WEIGHTS).collect()


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_budget([10, 100, 1000, 0], [3, 2, 1, 5], 1110, max_copies=3) == [
        30,
        300,
        780,
        0,
    ]
    assert allocate_budget([5, 5], [0, 0], 10, max_copies=3) == [0, 0]


def test_sampling_rates_and_copies_meet_source_targets(balanced):
    targets = {row.source: row.target for row in balanced}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in balanced))
    for source in WEIGHTS:
        rows = [row for row in balanced if row.source == source]
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=3
        )


def test_rates_are_exponentially_tilted_and_rounded_to_floor_or_ceiling(balanced):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in balanced
    )
    for source in ("hot", "plain"):
        tilts = [
            math.log(row.rate) / row.size
            for row in balanced
            if row.source == source and 0 < row.rate < 3
        ]
        assert min(tilts) == pytest.approx(max(tilts))


def test_edge_case_rows(docs, balanced):
    assert len(balanced) == docs.count()
    assert all(row.size == len(split_words(row.text)) for row in balanced)
    assert {
        row.copies for row in balanced if row.source == "unnamed" or not row.text
    } == {0}
    assert {row.copies for row in balanced if row.source == "tiny"} == {3}
    assert {row.copies for row in balanced if row.doc_id == -1} == {0, 1}
    assert_columns_preserved(balanced)
    assert list_sources(docs) == ["hot", "plain", "tiny", "unnamed", None]


def test_mix_replicates_rows_unchanged_regardless_of_query_plan(spark, docs, balanced):
    with settings(spark, LARGE_SCALE_CONF):
        mixed_df = mix_sources(docs.repartition(3), WEIGHTS)
        rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and {row.size for row in rows} == {"size"}
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in balanced for _ in range(row.copies)
    )


def test_empty_input_and_invalid_weights(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert balance_sources(empty_df, {}).collect() == []
    with pytest.raises(ValueError):
        balance_sources(empty_df, {"a": -1})


def test_corpus_mix_is_within_tolerance_of_targets(spark, medium_archive):
    rows = source_mix(spark, medium_archive).collect()
    assert len(rows) == read_table(spark, medium_archive, "documents").count()
    for source, target in {row.source: row.target for row in rows}.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.01
        )
