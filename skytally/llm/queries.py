"""Queries that run each operator with its production settings on the tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.embedding_dedup import find_near_duplicate_vectors
from skytally.llm.jaccard_join import similarity_classes
from skytally.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from skytally.llm.line_dedup import ShortRepeatRule, remove_repeated_lines
from skytally.llm.mixing import balance_sources, list_sources, word_count
from skytally.llm.neighbour_graph import build_index
from skytally.llm.packing import tokenize_into_pieces, pack_pieces
from skytally.llm.recall import search_with_target_recall
from skytally.llm.span_dedup import remove_repeated_spans
from skytally.llm.token_counts import count_tokens, read_vocabulary

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the corpus table at ``{corpus_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labels of the documents that are not held out."""
    return train_language_model(docs.filter(~is_held_out()))


def default_source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Return the default mixing weights, which cycle through 1, 2, 3 in source order."""
    return {source: index % 3 + 1 for index, source in enumerate(list_sources(docs))}


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents into pieces that each fit in a training sequence."""
    return tokenize_into_pieces(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, with a recall of at least 0.9."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return search_with_target_recall(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
        target=0.9,
    )


def duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and cluster within its label, at a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document. Rows marked ``held_out`` show how the model performs on unseen text."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with at most three copies of each."""
    docs = read_table(spark, corpus_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mix = balance_sources(
        doc_sizes,
        default_source_weights(docs),
        size=F.col("size"),
        budget=1.0,
        max_copies=3,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return similarity_classes(
        read_table(spark, corpus_dir, "documents"), threshold=0.85, words=4
    )


def without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen lines from every document, except for short coincidental matches."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return _with_removed_chars(remove_repeated_lines(docs, short=ShortRepeatRule()))


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def without_repeated_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from every document."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return _with_removed_chars(remove_repeated_spans(docs))


def word_piece_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the subword tokens in every document."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    token_counts = count_tokens(read_table(spark, corpus_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_tokens", "n_unknown")


def _with_removed_chars(cleaned_docs: DataFrame) -> DataFrame:
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned_docs.withColumn("removed_chars", removed_chars)
