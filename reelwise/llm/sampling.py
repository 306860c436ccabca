"""Bounded stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelwise.llm.staging import stage_to_parquet
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import top_k


def bottom_k_sample(df: DataFrame, label_col: str, k: int) -> DataFrame:
    """Return the ``k`` distinct rows per label with the lowest ``draw``, a uniform 64-bit hash.

    Adds ``rank`` and ``total``, the label's distinct row count. Rows are prefiltered to about
    ``2 * k`` per label so that no task has to sort all rows of a frequent label.
    """
    distinct_df = stage_to_parquet(df.distinct())
    label_counts = distinct_df.groupBy(label_col).agg(count("*").alias("total"))
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("total")
    candidates = lookup_join(
        distinct_df, stage_to_parquet(label_counts), label_col
    ).filter(expected_rank <= 2 * k + 50)
    return stage_to_parquet(top_k(candidates, [label_col], ["draw"], k))
