"""Jobs that run each corpus operator with production settings on the tables in one folder.

The folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each job returns a compact
report, with digests in place of texts and token ids. See each operator's docstring for edge-case handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tiffin.llm.corpus import doc_id, assign_fold, read_table
from tiffin.llm.decontamination import flag_contaminated
from tiffin.llm.language_id import fit_language_model, identify_languages
from tiffin.llm.line_dedup import drop_repeated_lines
from tiffin.llm.near_dedup import find_near_duplicates
from tiffin.llm.packing import chunk_documents, pack_chunks
from tiffin.llm.quality_classifier import fit_quality_model, score_quality
from tiffin.llm.quality_rules import evaluate_quality
from tiffin.llm.secret_scan import find_secrets
from tiffin.llm.substring_dedup import find_repeated_passages
from tiffin.llm.token_files import read_documents, write_token_files
from tiffin.sources.scratch import Scratch

END_ID = 2
SEQUENCE_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of at least 50 words duplicated from an earlier document, with the word range in each document."""
    return find_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc.doc_id",
        "source.doc_id AS source_doc_id",
        "start AS start_word",
        "end AS end_word",
        "source_start AS source_start_word",
        "source_end AS source_end_word",
        "n_edits",
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    path = Scratch(spark).child("tokens")
    write_token_files(read_table(spark, folder, "documents"), path, END_ID)
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of strong (standalone) findings, plus the spans of all findings."""

    def filter_strong_findings(*kinds: str) -> Column:
        return F.filter(
            "secrets", lambda finding: ~finding.is_weak & finding.kind.isin(*kinds)
        )

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, folder, "documents")).select(
        doc_id(),
        *(
            size(filter_strong_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_strong_findings(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents (``held_out``) is excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        doc_id(), held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into sequences of 1,024 tokens."""
    return plan_sequences(read_table(spark, folder, "documents"))


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Chunk documents and pack them into sequences, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(docs, SEQUENCE_TOKENS, END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and minimum edit distance."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(doc_id(), "contaminated", "n_items", "n_edits")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's original and dropped line counts, and a digest of the remaining text."""
    deduplicated = drop_boilerplate(read_table(spark, folder, "documents"))
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        doc_id(), "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """Drop lines of 40 or more characters shared by at least five documents, except in the one with the largest id."""
    return drop_repeated_lines(docs, min_chars=40, min_docs=5, keep="last")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. One fifth of the labels (``held_out``) is excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    scored = score_quality(
        docs,
        fit_quality_model(docs, read_table(spark, folder, "labels").filter(~held_out)),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        doc_id(), held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.85."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, shingle_words=3, min_similarity=0.85).drop("doc")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics and whether it passes the fixed and the language and source rules."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )
