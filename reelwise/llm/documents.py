"""Document keys for joining fingerprint results back to the source documents.

The struct column ``doc`` is a composite key of the document id and a hash of its text. This keeps
rows with a null or duplicate id from matching each other's results, while rows with the same id and
text are treated as one document. Keys sort by id, nulls first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when, xxhash64


def text_column() -> Column:
    """Return ``text`` cast to string, which also handles an untyped all-null column."""
    return col("text").cast("string").alias("text")


def doc_key() -> Column:
    """Build the composite ``doc`` key from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    # Keep both fields nullable to match stored keys. Otherwise a join would cast and reshuffle.
    text_hash = when(isnotnull("text"), xxhash64(text_column())).alias("version")
    return struct(doc_id, text_hash).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and ``text`` of each row."""
    return docs.select(doc_key(), text_column())


def with_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a DataFrame with one row per ``doc``. Texts are shuffled only once."""
    return select_keyed_texts(docs).dropDuplicates(["doc"]).join(keys_df, "doc")


def select_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc`` key in ``keys_df``."""
    deduplicated_df = docs.select(doc_key(), struct("*").alias("row")).dropDuplicates(
        ["doc"]
    )
    return deduplicated_df.join(keys_df, "doc", "left_semi").select("row.*")
