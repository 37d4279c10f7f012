"""Count WordPiece tokens in linear time, without building the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), storing only the length of each
node's list of popped tokens.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import broadcast_model, iter_utf8_bytes
from skytally.llm.rows import unwrap_row, wrap_row

CONTINUATION_PREFIX = "##"

_WORD_PATTERN = re.compile(r"[^\W_]+|\S")
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ROOT, _CONTINUATION_ROOT, _NOWHERE = 0, 1, -1

# Both counts are packed into one integer: a known piece adds 1 and an unknown word adds this increment.
_UNKNOWN_INCREMENT = 2**32

_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 48


class _TokenCountCache(dict):
    """Cache of packed token counts for short chunks of text. Cleared when full to bound memory use."""

    def __init__(self, count_fn: Callable[[bytes], int]):
        super().__init__()
        self._tally = count_fn

    def __missing__(self, chunk: bytes) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        packed_count = self._tally(chunk)
        if len(chunk) <= _LONGEST_REMEMBERED:
            self[chunk] = packed_count
        return packed_count


class PieceAutomaton:
    """A trie of word pieces with failure links. Pieces that continue a word start with ``##``.

    When no edge matches the next character, greedy longest-match would emit some pieces and continue with the
    remaining suffix. ``pops`` holds the number of pieces emitted, and ``links`` the node for that suffix.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.links = [_NOWHERE] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _CONTINUATION_ROOT, 1
                else:
                    self.links[node], self.pops[node] = self._step(
                        self.links[parent], self.pops[parent], character
                    )

    def count_word(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching cannot tokenize it."""
        node, count = _ROOT, 0
        for character in word:
            node, count = self._step(node, count, character)
        while node > _CONTINUATION_ROOT:
            node, count = self.links[node], count + self.pops[node]
        return None if node == _NOWHERE else count

    def count_text(self, text: bytes) -> tuple[int, int]:
        """Return the number of tokens in a UTF-8 text, and how many of them are unknown words."""
        unknown, known = divmod(
            sum(map(self._tallies.__getitem__, text.split())), _UNKNOWN_INCREMENT
        )
        return known + unknown, unknown

    @cached_property
    def _tallies(self) -> _TokenCountCache:
        return _TokenCountCache(self._tally)

    def _tally(self, chunk: bytes) -> int:
        return sum(
            self.count_word(word) or _UNKNOWN_INCREMENT
            for word in _WORD_PATTERN.findall(chunk.decode(errors="replace"))
        )

    def _insert(self, piece: str) -> int:
        node = _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _ROOT
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _step(self, node: int, count: int, character: str) -> tuple[int, int]:
        while node != _NOWHERE:
            if child := self.edges[node].get(character):
                return child, count
            node, count = self.links[node], count + self.pops[node]
        return _NOWHERE, count


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file with one piece per line, or from a SentencePiece ``.model`` file.

    For SentencePiece, pieces with the word-start marker become word-initial pieces and all others become
    continuation pieces. Single characters are added in both forms.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    regular_ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    vocabulary = []
    for piece in model.id_to_piece(regular_ids):
        stripped = piece.removeprefix(_WORD_START_MARKER)
        if stripped != piece or len(stripped) == 1:
            vocabulary.append(stripped)
        if stripped == piece or len(stripped) == 1:
            vocabulary.append(CONTINUATION_PREFIX + stripped)
    return vocabulary


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_tokens``, the greedy WordPiece token count of each text, and ``n_unknown``, its unknown word count.

    A word is a run of letters and digits, or any other single non-whitespace character; case is preserved. A word
    that the vocabulary cannot tokenize counts as one token. Words and texts may have any length, and a null
    or empty text has no tokens. Rows are counted independently, including duplicates and rows without an
    id, so there is no shuffle. Other columns pass through unless they share a name with an output column.
    Empty input gives empty output.
    """
    automaton = broadcast_model(docs.sparkSession, PieceAutomaton(vocabulary))

    @F.arrow_udf("tokens long, unknown long")
    def count_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"tokens": pa.int64(), "unknown": pa.int64()})
        return pa.array(
            [automaton.value.count_text(text) for text in iter_utf8_bytes(texts)],
            result_type,
        )

    counted = wrap_row(docs, counts=count_batch("text"))
    return unwrap_row(
        counted, n_tokens=F.col("counts.tokens"), n_unknown=F.col("counts.unknown")
    )
