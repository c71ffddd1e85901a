"""Read and write a corpus as a single stream of token ids, stored in grammar-compressed shards.

A token file directory contains two Parquet tables:

- ``shards``: one row per shard, with its grammar and the ids and sizes of its documents. The shards
  written by one task form a ``part``, and ``start_in_part`` is the shard's token offset within that part.
- ``parts``: the token offset of each part. It is written last, so incomplete output can't be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import sizes_to_offsets, split
from tiffin.llm.corpus import doc_id, sanitized_text
from tiffin.llm.grammar import Grammar, compress, symbol_type
from tiffin.llm.tokenizing import Encoder, read_tokenizer
from tiffin.llm.workers import prepare_workers, text_blocks
from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.operators.rows import literal_frame

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "n_terminals": pa.int32(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKEN_RANGE_SCHEMA = pa.schema({"start": pa.int64(), "ids": pa.binary()})
_PARTITION_SCHEMA = "part int, part_start bigint"

# Rows are megabytes each, so Parquet must check sizes after every row to keep pages and row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    shard_tokens: int = 2**21,
    max_rules: int = 15_000,
) -> None:
    """Tokenize all texts, append ``end_id`` to each, and write the ids to a new directory in ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens``; documents are never split, however long. Each shard has
    its own grammar. Symbols take two bytes as long as the vocabulary and rules total at most 65,536.

    Every row is written, including duplicates. Rows with the same id are ordered by text, and null ids
    sort last. A null or empty text encodes to just the end id, and an empty input produces an empty stream.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    # Compression is already CPU-intensive, so use a larger cache to reduce tokenizer calls.
    encoder = spark.sparkContext.broadcast(
        Encoder(read_tokenizer(tokenizer_path), end_id, slot_bits=21)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for part, doc_ids, documents in _gather_shards(
            batches, encoder.value, shard_tokens
        ):
            ids = np.concatenate(documents)
            grammar = compress(ids, encoder.value.n_ids, max_rules)
            metadata = [
                part,
                start,
                len(ids),
                doc_ids,
                list(map(len, documents)),
                grammar.n_terminals,
            ]
            payload = [
                grammar.rules.tobytes(),
                grammar.rule_lengths.tobytes(),
                grammar.symbols.tobytes(),
            ]
            yield pa.record_batch(
                [[value] for value in metadata + payload], schema=_SHARD_SCHEMA
            )
            start += len(ids)

    # Spark collects a sample of the range keys, so include only a short text prefix, enough to split a skewed id.
    by_id = asc_nulls_last("doc_id")
    sorted_docs = docs.select(doc_id(), sanitized_text()).repartitionByRange(
        by_id, substring("text", 1, 32)
    )
    sorted_docs = sorted_docs.sortWithinPartitions(by_id, "text").withColumn(
        "part", spark_partition_id()
    )
    sorted_docs.mapInArrow(
        encode_partition, from_arrow_schema(_SHARD_SCHEMA)
    ).write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

    # Safe to collect: there is one part per shuffle partition, regardless of the token count.
    sizes = sorted(
        _read_raw_shards(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    starts = zip(
        (part for part, _ in sizes),
        sizes_to_offsets([size for _, size in sizes]).tolist(),
    )
    literal_frame(spark, starts, _PARTITION_SCHEMA).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode each document into a row of ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            bounds = sizes_to_offsets(shard["doc_tokens"])
            ids = [
                document.tobytes()
                for document in split(_grammar_from_shard(shard).decode(), bounds)
            ]
            columns = [
                shard["doc_ids"],
                shard["start"] + bounds[:-1],
                shard["doc_tokens"],
                ids,
            ]
            yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)

    return read_shards(spark, path).mapInArrow(
        decode, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Decode only the tokens in ``[start, stop)``, returning a row of ``start`` and ``ids`` per overlapping shard."""
    prepare_workers(spark)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids = _grammar_from_shard(shard).extract(
                start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                [[max(start, shard["start"])], [ids.tobytes()]],
                schema=_TOKEN_RANGE_SCHEMA,
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return (
        read_shards(spark, path)
        .where(overlaps)
        .mapInArrow(extract, from_arrow_schema(_TOKEN_RANGE_SCHEMA))
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add ``start``, each shard's global token offset."""
    parts = broadcast_if_small(
        spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts")
    )
    return (
        _read_raw_shards(spark, path)
        .join(parts, "part")
        .withColumn("start", expr("part_start + start_in_part"))
    )


def _read_raw_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _gather_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
    """Yield the partition id, document ids and token ids for each shard of one partition."""
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        encoded = (
            ids for block in text_blocks(batch["text"]) for ids in encoder.encode(block)
        )
        for part, document_id, ids in zip(
            batch["part"].to_pylist(), batch["doc_id"].to_pylist(), encoded, strict=True
        ):
            doc_ids.append(document_id)
            documents.append(ids)
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                yield part, doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield part, doc_ids, documents


def _grammar_from_shard(shard: dict) -> Grammar:
    rule_lengths = np.frombuffer(shard["rule_lengths"], "<u4")
    dtype = symbol_type(shard["n_terminals"] + len(rule_lengths))
    rules = np.frombuffer(shard["rules"], dtype).reshape(-1, 2)
    symbols = np.frombuffer(shard["symbols"], dtype)
    return Grammar(shard["n_terminals"], rules, rule_lengths, symbols)
