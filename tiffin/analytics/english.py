"""Natural-language queries: translate a question to SQL, run it in Spark, and summarize the result.

A translator is any function that maps a :class:`TranslationRequest` to SQL, such as an LLM call.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffin.analytics.catalog import query_views, ensure_views_registered
from tiffin.analytics.phrases import question_to_sql
from tiffin.analytics.views import VIEWS
from tiffin.errors import UnclearQuestionError
from tiffin.schema import TABLES
from tiffin.sources.scratch import checkpoint_dataframe

SAMPLE_QUESTION = "Which city brings the most revenue, and what is its average delay?"


@dataclass(frozen=True)
class TranslationRequest:
    """Translator input: the question, the schema, and the SQL and error of each failed attempt."""

    question: str
    schema: str
    failures: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Answer:
    """A question with its executed SQL, full result, and a summary of the first two rows."""

    question: str
    sql: str
    rows: DataFrame
    summary: str


def match_phrases(request: TranslationRequest) -> str:
    """Translate a request to SQL using the built-in rules in :mod:`tiffin.analytics.phrases`."""
    return question_to_sql(request.question)


def ask(
    spark: SparkSession,
    location: str,
    question: str,
    translate: Callable[[TranslationRequest], str] = match_phrases,
    attempts: int = 3,
) -> Answer:
    """Answer a question from a warehouse, passing failed SQL back to the translator for a retry."""
    ensure_views_registered(spark, location)
    schema = "\n".join(
        f"{name}({spark.table(name).schema.toDDL()})" for name in (*TABLES, *VIEWS)
    )
    request = TranslationRequest(question, schema)
    for _ in range(attempts):
        sql = translate(request)
        try:
            result_df = checkpoint_dataframe(query_views(spark, sql))
        except PySparkException as error:
            request = replace(request, failures=(*request.failures, (sql, str(error))))
        else:
            return Answer(question, sql, result_df, _summarize(result_df))
    raise UnclearQuestionError(
        f"found no valid query for {question!r} in {attempts} attempts"
    )


def answer_question(
    spark: SparkSession, location: str, question: str = SAMPLE_QUESTION
) -> DataFrame:
    """Return the result rows with the question, executed SQL and summary as leading columns."""
    answer = ask(spark, location, question)
    metadata_columns = [
        lit(getattr(answer, field)).alias(field)
        for field in ("question", "sql", "summary")
    ]
    return answer.rows.select(*metadata_columns, "*")


def _summarize(df: DataFrame) -> str:
    top_rows = [
        ", ".join(f"{name} {value}" for name, value in row.asDict().items())
        for row in df.take(2)
    ]
    if not top_rows:
        return "No rows match the question."
    if len(top_rows) == 1:
        return f"The answer is {top_rows[0]}."
    return f"First comes {top_rows[0]}; then {top_rows[1]}."
