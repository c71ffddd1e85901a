"""A five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage but the last preserves its input columns, whatever their names. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tiffin.llm.corpus import read_table
from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.jobs import drop_boilerplate, plan_sequences
from tiffin.llm.language_id import fit_language_model, identify_languages
from tiffin.llm.near_dedup import drop_near_duplicates
from tiffin.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the labelled rows and drop the documents it rejects.

    Texts that are null, empty or have no letters are always dropped. If no row is labelled, all others are kept.
    """
    nested_df = docs.select(struct("*").alias("row"), "text")
    return (
        identify_languages(nested_df, fit_language_model(docs))
        .filter("NOT rejected")
        .select("row.*")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars`` on changed rows, and drop documents with no lines left.

    Null and empty texts pass through unchanged.
    """
    cleaned_df = drop_boilerplate(
        docs.select(struct("*").dropFields("text").alias("row"), "doc_id", "text")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("IF(n_dropped > 0, length(text), row.n_chars)")
        )
    return cleaned_df.filter("n_dropped < n_lines").select(
        *(row[name].alias(name) for name in docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per group.

    Rows with a null id or no words are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text counts as one token."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is retained until the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        with previous_scratch:
            current_scratch = Scratch(spark)
            docs = current_scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs
