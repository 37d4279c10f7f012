"""Word shingle sets, with shingles ordered by ascending corpus-wide frequency.

Most shingles occur in a single document and can never contribute to an overlap, so each set is stored as its size
plus its shared shingles only. To find those, each batch of documents sends its distinct shingles, packed into
arrays, to the shards that count them, and the shards respond with the ones that occur more than once. This costs
eight bytes per shingle, shuffles no text, and sends a shingle to its shard once per batch however common it is.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.batches import (
    changes,
    iter_utf8_bytes,
    flatten,
    hash_items,
    hash_ranges,
    to_list_array,
    find_key_runs,
    slices,
)
from skytally.llm.rows import document_key
from skytally.session import get_shuffle_partitions
from skytally.workspace import Materializer, is_file_scan

_DOCUMENT_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "digest", "size", "set_hash")}
)

# A message is a request from a batch to a shard, or the shard's response. If ``documents`` is set, it instead
# holds batch metadata, which the shard returns unchanged.
_MESSAGE_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "shard": pa.int32(),
        "values": pa.list_(pa.int64()),
        "tags": pa.list_(pa.int16()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)

# A tag is the row index of the only document in the batch with the shingle, or the negated count if several have it.
_TAG_BITS = 16
_BATCH_BYTES = 6 * 2**20
_BATCH_ROWS = 2 ** (_TAG_BITS - 1) - 1
_TEXT_BYTES_PER_SHARD = 4 * 2**20

# A token packs its shingle's log frequency into the high bits and a serial number into the low bits.
_SERIAL_BITS, _STEPS_PER_DOUBLING = 48, 512


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's shingles of ``words`` words each.

    A shorter text yields one shingle and a blank text none. Words are split on ASCII whitespace, and only
    ASCII letters are lowercased.
    """
    word_hashes = hash_items(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    width = min(words, len(word_hashes))
    starts = np.arange(len(word_hashes) - width + 1)
    shingles = np.sort(hash_ranges(word_hashes, starts, starts + width))
    return shingles[changes(shingles)]


def build_shingle_sets(
    docs: DataFrame, words: int, materialize: Materializer
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, and shingle set ``size``, ``set_hash`` and ``tokens``.

    Tokens encode the shingles shared with at least one other row. They are sorted ascending, rarest first.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), document_key()["digest"].alias("digest"), "text"
    )
    # A retried task must rebuild the same batches, and only a file scan guarantees a deterministic row order.
    texts = texts if is_file_scan(texts) else materialize(texts)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    shards = num_partitions * (
        text_bytes // (num_partitions * _TEXT_BYTES_PER_SHARD) + 1
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    requests = texts.mapInArrow(
        partial(_build_shard_requests, words=words, shards=shards), message_schema
    )
    # Each partition holds only a few shards, so hash partitioning would give some tasks twice their share.
    by_shard = requests.repartitionById(num_partitions, "shard").groupBy("shard")
    responses = by_shard.applyInArrow(
        lambda table: _build_shard_responses(table, shards), message_schema
    )
    return responses.groupBy("batch").applyInArrow(
        _assemble_shingle_sets,
        "doc_id long, digest long, size long, set_hash long, tokens array<long>",
    )


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], words: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each shingle to a shard by its high bits, packing its low bits and its tag into the value sent."""
    first_batch_id = TaskContext.get().partitionId() << 32
    for batch_id, batch in enumerate(
        slices(batches, "text", _BATCH_BYTES, _BATCH_ROWS), first_batch_id
    ):
        shingle_sets = [
            shingle_hashes(text, words) for text in iter_utf8_bytes(batch["text"])
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        set_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64
        ).view(np.int64)
        hashes = np.concatenate(shingle_sets)
        order = np.argsort(hashes)
        hashes = hashes[order]
        doc_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.int16), sizes)[
            order
        ]
        starts, counts = find_key_runs(hashes)

        tags = np.where(counts == 1, doc_indices[starts], -counts).astype(np.uint16)
        values = (hashes[starts] << _TAG_BITS | tags).view(np.int64)
        shard_ids = ((hashes[starts] >> 32) * shards >> 32).astype(np.int32)
        shard_starts, lengths = find_key_runs(shard_ids)
        yield _build_message_batch(
            np.full(len(shard_starts), batch_id),
            shard=shard_ids[shard_starts],
            values=to_list_array(values, lengths),
        )

        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["digest"], sizes, set_hashes], _DOCUMENT_TYPE.names
        )
        shared_doc_indices = doc_indices[np.repeat(counts > 1, counts)]
        metadata = {
            "tags": to_list_array(shared_doc_indices, [len(shared_doc_indices)]),
            "documents": to_list_array(documents, [len(documents)]),
        }
        yield _build_message_batch(
            [batch_id],
            shard=[xxhash.xxh3_64_intdigest(str(batch_id).encode()) % shards],
            **metadata
        )


def _build_shard_responses(table: pa.Table, shards: int) -> pa.Table:
    requests, metadata = _split_metadata_messages(table)
    values, lengths = flatten(requests["values"].combine_chunks())
    tags = values.astype(np.int16)
    _, shingle_indices = np.unique(values >> _TAG_BITS, return_inverse=True)
    frequencies = np.bincount(shingle_indices, weights=np.maximum(-tags, 1))
    serials = np.cumsum(frequencies > 1) * shards + table["shard"][0].as_py()
    tokens = (
        np.round(np.log2(frequencies) * _STEPS_PER_DOUBLING).astype(np.int64)
        << _SERIAL_BITS
        | serials
    )

    is_shared = frequencies[shingle_indices] > 1
    request_indices = np.repeat(np.arange(len(lengths)), lengths)[is_shared]
    starts, counts = find_key_runs(request_indices)
    batch_ids, shard_ids = (
        requests[name].to_numpy()[request_indices[starts]]
        for name in ("batch", "shard")
    )
    payload = {
        "values": to_list_array(tokens[shingle_indices[is_shared]], counts),
        "tags": to_list_array(tags[is_shared], counts),
    }
    return pa.concat_tables(
        [
            pa.table(_build_message_batch(batch_ids, shard=shard_ids, **payload)),
            metadata.cast(_MESSAGE_SCHEMA),
        ]
    )


def _assemble_shingle_sets(table: pa.Table) -> pa.Table:
    responses, metadata = _split_metadata_messages(table.sort_by("shard"))
    tokens, tags = (
        flatten(responses[name].combine_chunks())[0] for name in ("values", "tags")
    )
    tokens, doc_indices = (
        np.repeat(column, np.maximum(-tags, 1)) for column in (tokens, tags)
    )
    doc_indices[doc_indices < 0] = metadata["tags"][0].values.to_numpy()
    documents = pa.Table.from_struct_array(metadata["documents"][0].values)
    counts = np.bincount(doc_indices, minlength=documents.num_rows)
    return documents.append_column(
        "tokens", to_list_array(tokens[np.lexsort((tokens, doc_indices))], counts)
    )


def _build_message_batch(batch, **columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(batch), field.type) for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, "batch": batch, **columns}, schema=_MESSAGE_SCHEMA
    )


def _split_metadata_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["documents"].is_null()), messages.filter(
        messages["documents"].is_valid()
    )
