"""Pack documents into fixed-size training sequences, splitting only those that are too long.

Bin packing is planned once for the whole corpus from the histogram of chunk lengths, which has at most
``capacity`` entries. Each chunk is then assigned to a sequence by its rank among chunks of that length.
"""

from collections.abc import Iterator, Mapping
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm import bin_packing
from tiffin.llm.corpus import doc_id, sanitized_text
from tiffin.llm.tokenizing import Encoder, read_tokenizer
from tiffin.llm.workers import prepare_workers, text_blocks
from tiffin.operators.rows import literal_frame
from tiffin.sources.scratch import Scratch

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, first_sequence bigint, each bigint, first_offset bigint"


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` in the document, its
    ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers. Only a document's first
    chunk may be shorter than ``capacity``. Every row is a separate document, even if its id is null or
    duplicated. A null or empty text produces only ``end_id``. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(read_tokenizer(tokenizer_path), end_id)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                token_ids
                for block in text_blocks(batch["text"])
                for token_ids in encoder.value.encode(block)
            )
            chunks = []
            for document_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                for chunk_index, end in enumerate(
                    range(
                        (len(token_ids) - 1) % capacity + 1,
                        len(token_ids) + 1,
                        capacity,
                    )
                ):
                    start = max(end - capacity, 0)
                    chunks.append(
                        (
                            document_id,
                            chunk_index,
                            start,
                            end - start,
                            token_ids[start:end].tobytes(),
                        )
                    )
            if chunks:
                yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        tokenize_and_chunk, from_arrow_schema(_CHUNK_SCHEMA)
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between chunks.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Other columns are
    preserved and used as tie-breakers, so the result doesn't depend on partitioning. Duplicate rows
    are placed separately, and empty input produces no sequences.
    """
    spark = chunks.sparkSession
    chunks = Scratch(spark).keep(chunks.drop("sequence_id", "offset"))
    bounded_length = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(chunks.groupBy(bounded_length).count().collect())
    # Safe to broadcast: the plan has only a few rows per length, regardless of the number of chunks.
    placements = broadcast(
        literal_frame(
            spark,
            _generate_placements(bin_packing.pack(histogram, capacity)),
            _PLACEMENT_SCHEMA,
        )
    )
    return (
        _rank_within_length(chunks, histogram)
        .join(placements, "length")
        .where("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
        )
    )


def _generate_placements(plan: list[bin_packing.Bins]) -> Iterator[tuple[int, ...]]:
    """Yield placement rows that map consecutive ranks of each length to consecutive sequences."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for bins in plan:
        offset = 0
        for length, chunks_per_sequence in bins.content:
            rank = next_rank.get(length, 0)
            yield length, rank, bins.count * chunks_per_sequence, sequence_id, chunks_per_sequence, offset
            next_rank[length] = rank + bins.count * chunks_per_sequence
            offset += length * chunks_per_sequence
        sequence_id += bins.count


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, returning ``row``, ``length`` and ``rank``.

    To avoid skew, the n chunks of a length are hashed into sqrt(n) buckets (``lot``), so no window
    partition has more than about sqrt(n) rows.
    """
    buckets_per_length = [(length, isqrt(count)) for length, count in histogram.items()]
    bucketed = (
        chunks.select(
            struct("*").alias("row"), col("length").cast("bigint").alias("length")
        )
        .join(
            broadcast(
                literal_frame(
                    chunks.sparkSession,
                    buckets_per_length,
                    "length bigint, n_lots bigint",
                )
            ),
            "length",
        )
        .select("row", "length", pmod(xxhash64("row"), "n_lots").alias("lot"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", (running_count - col("count")).alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lot").orderBy("row")) - 1
    )
    return bucketed.join(bucket_offsets, ["length", "lot"]).select(
        "row", "length", (col("before") + rank_in_bucket).alias("rank")
    )
