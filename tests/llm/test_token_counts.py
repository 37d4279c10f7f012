import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.queries import read_table, resolve_tokenizer_path, word_piece_counts
from skytally.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from tests.llm.corpora import assert_columns_preserved, documents, with_clashing_columns
from tests.support import get_physical_plan

TOKEN_STRATEGY = st.text("abc", min_size=1, max_size=4)


def greedy_tokenize(word, vocabulary):
    token_count, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return None
        token_count, start = token_count + 1, match_ends[-1]
    return token_count


@settings(max_examples=400, deadline=None, database=None)
@given(st.sets(TOKEN_STRATEGY), st.sets(TOKEN_STRATEGY), st.text("abc", max_size=12))
def test_automaton_count_equals_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    vocabulary = initial_pieces | {"##" + piece for piece in continuation_pieces}
    assert PieceAutomaton(vocabulary).count_word(word) == greedy_tokenize(
        word, vocabulary
    )


def test_failure_transition_emits_multiple_pieces():
    automaton = PieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count_word(word) for word in ("abcdz", "abcdx", "abcdy", "abcd")
    ] == [4, 1, 3, None]


def test_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aa\n,\n")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a,aaa b"),
        (4, "a" * 200_001),
        (5, "a a"),
        (5, "a a"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "N_Tokens", "counts")
    counts_df = count_tokens(docs, read_vocabulary(str(tmp_path / "vocab.txt")))
    actual = counts_df.collect()
    assert [row.n_tokens for row in actual] == [0, 0, 0, 5, 100_001, 2, 2]
    assert [row.n_unknown for row in actual] == [0, 0, 0, 1, 0, 0, 0]
    assert_columns_preserved(actual)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), []).collect() == []


def test_corpus_counts_match_greedy_tokenizer(spark, small_archive):
    vocabulary = set(read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model")))
    expected = {
        row.doc_id: sum(
            greedy_tokenize(word, vocabulary) or 1
            for word in re.findall(r"[^\W_]+|\S", row.text)
        )
        for row in read_table(spark, small_archive, "documents").collect()
    }
    assert {
        row.doc_id: row.n_tokens
        for row in word_piece_counts(spark, small_archive).collect()
    } == expected
