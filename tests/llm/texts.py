"""Synthetic documents for the corpus tests: generated text and edge-case rows."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka ri lo ven tus mik ol har sti nä jö ek".split(),
    "south": "ba que zo ña ci ol ar dos em gui ll ví".split(),
    "east": "ша ко ли тр ев на ми ов ст ру де я".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "doc _doc row node seed place start end length part rank score kept rejected secrets n_words n_lines n_items "
    "_lines _dropped _group _n_kept _spans ratio bucket weight label count turn lot digest quality a.b"
).split()


def generate_words(seed, n_words, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, language="north"):
    return " ".join(generate_words(seed, n_words, language))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{edit}"], [], [words[pos], f"more{seed}x{edit}"]]
        )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def create_documents_df(spark, rows):
    """Create a DataFrame with up to three partitions from (doc_id, text[, lang[, source]]) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs_df):
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_other_columns_preserved(result_df, *added_columns):
    other_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in added_columns
    ]
    assert len(result_df.columns) == len(set(result_df.columns))
    assert [
        set(row) for row in result_df.select(other_columns).distinct().collect()
    ] == [{"mine"}]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = "\n".join(generate_text(f"long {line}", 40) for line in range(3_000))

EDGE_CASE_ROWS = [
    (1, None, "north", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c\n", "north", None),
    (None, generate_text("no id", 60), None, "web"),
    (None, None, None, None),
    (4, generate_text("twice", 60), "north", "web"),
    (4, generate_text("twice", 60), "north", "web"),
    (5, generate_text("one id", 60), "north", "web"),
    (5, generate_text("two texts", 60, "south"), "south", "web"),
    (-(2**63), "😀 ǅ İ\x00   <|endoftext|> it's  \n\n", "south", "books"),
    (2**63 - 1, LONG_TEXT, "north", "books"),
    (6, "x" * 20_000, "north", "books"),
    (7, "12 34 !?", "south", "books"),
]
