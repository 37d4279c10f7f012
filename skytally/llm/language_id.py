"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. A classifier that only has to separate
two related languages can devote all its weights to the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import broadcast_model, iter_utf8_bytes
from skytally.llm.lottery import draw
from skytally.llm.rows import unwrap_row, wrap_row
from skytally.operators.columns import with_columns_no_inline

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "finnic": ["et", "fi"],
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "indo-aryan": ["bn", "hi", "mr", "ne", "ur"],
    "malayic": ["id", "ms"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_MASKS = [np.uint32(256**length - 1) for length in (2, 3, 4)]
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_TWO_SPACES = 0x2020
_EXCERPT_WORDS = 6
_BLOCK_ROWS = 512

# Sigmoid slope for mapping margins to confidence: 0.5 at the decision boundary, 0.98 at the training margin of 1.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class Vote:
    """One-vs-one classifier with a linear SVM per class pair. A positive margin favours the pair's first class."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, np.ndarray]]) -> "Vote":
        """Train each pairwise SVM on the labelled examples of its two classes."""
        classes = sorted({label for label, _ in examples})
        svm_weights = []
        for pair in combinations(classes, 2):
            labels, features = zip(
                *(example for example in examples if example[0] in pair)
            )
            svm_weights.append(
                fit_linear_svm(
                    features, [1 if label == pair[0] else -1 for label in labels]
                )
            )
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, _NUM_FEATURES)
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the most votes and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.classes), len(features)))
        min_confidence = np.ones_like(votes)
        for pair, margin in zip(
            combinations(range(len(self.classes)), 2), self.weights @ features.T
        ):
            for class_idx, class_margin in zip(pair, (margin, -margin)):
                votes[class_idx] += class_margin > 0
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx],
                    (1 + np.tanh(_CONFIDENCE_SLOPE * class_margin / 2)) / 2,
                )
        best = np.argmax(votes + min_confidence / 2, axis=0)
        return (
            np.array(self.classes, object)[best],
            min_confidence[best, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    family_vote: Vote
    language_votes: dict[str, Vote]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and a score in [0, 1], the product of the two stages' confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.language_votes:
            return languages, scores
        rows_with_letters = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        for start in range(0, len(rows_with_letters), _BLOCK_ROWS):
            rows = rows_with_letters[start : start + _BLOCK_ROWS]
            features = np.stack(
                [
                    _ngram_features(text)
                    for text in iter_utf8_bytes(pc.utf8_lower(texts.take(rows)))
                ]
            )
            families, scores[rows] = self.family_vote.decide(features)
            for family in set(families):
                in_family = families == family
                languages[rows[in_family]], confidence = self.language_votes[
                    family
                ].decide(features[in_family])
                scores[rows[in_family]] *= confidence
        return languages, scores


def fit_linear_svm(
    features: Sequence[np.ndarray],
    labels: Sequence[int],
    cost: float = 4.0,
    epochs: int = 10,
) -> np.ndarray:
    """Fit weights that minimize regularized hinge loss by dual coordinate descent. Expects unit-norm rows and +1/-1 labels."""
    weights = np.zeros(len(features[0]), np.float32)
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(features)).tolist():
            label = int(labels[row])
            example = features[row].astype(np.float32)
            dual = min(
                max(duals[row] + 1 - label * float(example @ weights), 0.0), cost
            )
            if dual != duals[row]:
                weights += (dual - duals[row]) * label * example
                duals[row] = dual
    return weights


def train_language_model(
    labelled: DataFrame,
    max_training_rows: int = 2000,
    families: Mapping[str, list[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a sample of at most ``max_training_rows`` distinct texts.

    The sample is stratified evenly by language and selected by text hash, so duplicates count once and
    training is deterministic. Each text is used both in full and as a short excerpt, so the classifiers
    also handle short texts. Rows with no label or no letters are ignored; if no rows remain, the model
    predicts ``und`` for every text.
    """
    valid_rows = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = _stratified_sample(
        valid_rows.select("lang", "text", draw("text").alias("draw")), max_training_rows
    )
    featurized = sample.select(
        "lang",
        "draw",
        F.arrow_udf(_extract_training_features, "binary")("text").alias("features"),
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    by_family = defaultdict(list)
    for language, _, features in (
        featurized.orderBy("draw", "lang").limit(max_training_rows).collect()
    ):
        feature_vectors = np.frombuffer(features, np.float16).reshape(-1, _NUM_FEATURES)
        by_family[family_by_language.get(language, language)] += [
            (language, example) for example in feature_vectors
        ]
    family_classifier = Vote.fit(
        [
            (family, example)
            for family, examples in by_family.items()
            for _, example in examples
        ]
    )
    return LanguageModel(
        family_classifier,
        {family: Vote.fit(examples) for family, examples in by_family.items()},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], predicted from the full, untruncated text.

    Null texts and texts without letters get ``und`` with score 0. Exact ties go to the label that sorts
    first. Each row is scored independently, including duplicates, with no shuffle. Other columns pass
    through unless their names collide with the output columns. Empty input gives empty output.
    """
    return unwrap_row(
        _with_prediction(docs, model),
        lang_pred=F.col("guess.lang"),
        score=F.col("guess.score"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return, unchanged, the rows identified as one of the model's languages with a score of at least ``min_score``."""
    is_identified = (F.col("guess.lang") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return unwrap_row(_with_prediction(docs, model).filter(is_identified))


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages, scores = model_broadcast.value.predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    return with_columns_no_inline(
        wrap_row(docs), {"guess": predict_language("row.text")}
    )


def _stratified_sample(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct texts, at least one per language, rescaling ``draw`` to a common range."""
    language_stats = texts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts"), F.min("draw").alias("lowest")
    )
    stats_table = language_stats.orderBy("lang").limit(sample_size + 1).toArrow()
    if stats_table.num_rows > sample_size:
        raise ValueError(
            f"A sample of {sample_size} rows cannot cover all languages. Raise max_training_rows."
        )
    approx_rank = (F.col("draw") - F.col("lowest")) * F.col("texts")
    ranked = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(stats_table)), "lang"
    ).withColumn("draw", approx_rank)
    return ranked.filter(
        F.col("draw") * stats_table.num_rows < sample_size
    ).dropDuplicates(["lang", "draw"])


def _extract_training_features(texts: pa.Array) -> pa.Array:
    examples = []
    for text in iter_utf8_bytes(pc.utf8_lower(texts)):
        words = text.translate(_LETTERS_ONLY).split()
        excerpt = b" ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])
        examples.append(
            np.stack([_ngram_features(text), _ngram_features(excerpt)])
            .astype(np.float16)
            .tobytes()
        )
    return pa.array(examples, pa.binary())


def _ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of a text's relative hashed n-gram frequencies, a unit-norm vector."""
    padded = b" " + text.translate(_LETTERS_ONLY) + b"   "
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
    ngrams = ngrams[ngrams & _NGRAM_MASKS[0] != _TWO_SPACES]
    hashed = (
        np.concatenate([ngrams & mask for mask in _NGRAM_MASKS]) * _HASH_MULTIPLIER
    ) >> (32 - _FEATURE_BITS)
    return np.sqrt(
        np.bincount(hashed, minlength=_NUM_FEATURES).astype(np.float32)
        / max(len(hashed), 1)
    )
