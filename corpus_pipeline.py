"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is materialized.

Every stage processes texts of any length without truncation and returns an empty table for empty input. Extra
columns, regardless of name, pass through unchanged in all stages but the last, which drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.jaccard_join import drop_near_duplicates
from skytally.llm.language_id import filter_by_language_score
from skytally.llm.line_dedup import ShortRepeatRule, remove_repeated_lines
from skytally.llm.mixing import mix_sources
from skytally.llm.packing import pack_pieces
from skytally.llm.queries import (
    SEQUENCE_TOKENS,
    fit_language_model,
    read_table,
    default_source_weights,
    tokenize_documents,
)
from skytally.llm.rows import unwrap_row
from skytally.operators.columns import with_columns_no_inline
from skytally.workspace import materialize_to_parquet

# Python workers are reused across stages and retain the memory of their largest batch (up to 64 MB of text by default).
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "3m")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text is confidently classified as one of the corpus's labelled languages.

    Retained rows are unchanged. Null texts and texts with no letters are dropped. The filter ignores a row's own
    label, id and source, so duplicate rows get the same result. With no labels to train on, the output is empty.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of lines, update ``n_chars``, and drop documents that become blank.

    Spans of one or two lines are also removed, unless they are short and rare enough to be coincidental.
    Rows with nothing to remove are unchanged, including null and empty texts. A span is retained in the document
    with the smallest id (nulls last), and rows with the same id and text get the same result.
    """
    configure_arrow_batch_size(spark)
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough), short=ShortRepeatRule()
    )
    deduped = with_columns_no_inline(
        deduped, {"text": F.col("text"), "changed": F.size("removed_spans") > 0}
    )
    n_chars = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars"))
    return unwrap_row(
        deduped.filter(~F.col("changed") | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per cluster.

    Rows with a null id or no words are not clustered and are retained. Rows with the same id and text are
    deduplicated to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, threshold=0.8, words=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that word counts per source match the default source weights.

    A null source is treated as a separate source, and rows with no words are dropped. Duplicate rows are counted
    individually. Ties between rows of the same source and size are broken by a hash of the id.
    """
    configure_arrow_batch_size(spark)
    return mix_sources(docs, default_source_weights(docs), budget=1.0, max_copies=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids``, ``sequence_id`` and ``offset``.

    Every copy of a document is packed, even if its id is null. A null or empty text yields only the end-of-text
    token. Ties between pieces of equal length are broken by a hash of the id.
    """
    configure_arrow_batch_size(spark)
    return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
