"""Group ratings by user in partitions of bounded size.

There are nearly as many (user, genre) groups as ratings, so map-side aggregation fills task memory
and barely reduces the shuffle. Instead, the ratings are shuffled once up front, with their genres
packed into arrays, and the partition count scales with the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from reelwise.operators import matrix
from reelwise.operators.joins import ROWS_PER_TASK, lookup_join, partition_count
from reelwise.operators.matrix import CELL_KEYS
from reelwise.sources import files

# Inputs smaller than this are not worth a sampling pass.
_SMALL_INPUT_BYTES = 16 * 2**20

# The sample only affects partitioning. Results always include every rating.
_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class Spread:
    """Plan for partitioning ratings by user into ``tasks`` partitions (None lets Spark decide).

    ``hot_users`` are skewed keys that would each fill much of a partition, so their rows are first
    salted across all partitions.
    """

    tasks: int | None = None
    hot_users: Sequence[int] = ()

    @classmethod
    def of(cls, ratings: DataFrame) -> "Spread":
        """Build a plan for ``ratings``, or any DataFrame with similar row counts per user."""
        paths = map(unquote, ratings.inputFiles())
        cumulative_bytes = accumulate(
            files.size_of(ratings.sparkSession, path) for path in paths
        )
        if ratings.inputFiles() and all(
            total < _SMALL_INPUT_BYTES for total in cumulative_bytes
        ):
            return cls()
        sample = ratings.select("user_id").sample(_SAMPLE_FRACTION, seed=0)
        estimated_counts = sample.groupBy("user_id").agg(
            (count("*") / _SAMPLE_FRACTION).alias("rows")
        )
        hot_user = when(col("rows") > ROWS_PER_TASK / 4, col("user_id"))
        total_rows, hot_users = estimated_counts.agg(
            F.sum("rows"), collect_list(hot_user)
        ).first()
        return cls(partition_count(ratings, total_rows or 0, ROWS_PER_TASK), hot_users)

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows of the ``hot_users``."""
        return col("user_id").isin(*self.hot_users).eqNullSafe(True)

    def dealt(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition ``rows`` by user and any ``extra_keys``."""
        return rows.repartition(
            *([self.tasks] if self.tasks else []), "user_id", *extra_keys
        )

    def with_movies(
        self, rows: DataFrame, movie_table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with one row per movie using `lookup_join`, without sorting ``rows``."""
        return lookup_join(
            rows,
            movie_table.hint("shuffle_hash") if self.tasks else movie_table,
            "movie_id",
            how,
        )

    def with_users(self, rows: DataFrame, user_table: DataFrame) -> DataFrame:
        """Inner join (user, movie) rows to a table with few rows per user, salting hot users."""
        if not self.hot_users:
            return self.dealt(rows).join(self.dealt(user_table), "user_id")
        salts = sequence(lit(0), when(self.is_hot(), self.tasks - 1).otherwise(0))
        replicated = self.dealt(user_table.withColumn("_salt", explode(salts)), "_salt")
        return self._placed(rows).join(replicated, ["user_id", "_salt"]).drop("_salt")

    def rated_cells(self, ratings: DataFrame) -> DataFrame:
        """Return the distinct (user, movie) pairs, regardless of rating value."""
        cells = self._placed(ratings.select(*CELL_KEYS))
        if self.hot_users:
            cells = self.dealt(cells.distinct(), "movie_id")
        return matrix.rated_cells(cells)

    def expanded(
        self, rows: DataFrame, movie_table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with few rows per movie, exploding the matches only after repartitioning."""
        entries = collect_list(struct(*movie_table.drop("movie_id").columns))
        packed = movie_table.groupBy("movie_id").agg(entries.alias("_entries"))
        joined = self._placed(self.with_movies(rows, packed, how))
        return joined.select("*", inline_outer("_entries")).drop("_entries")

    def sums(
        self, rows: DataFrame, by: Sequence[str], measures: dict[str, Column]
    ) -> DataFrame:
        """Sum ``measures`` over the output of `expanded`, grouped by the ``by`` columns and user.

        The result is partitioned by user, so downstream per-user operations need no shuffle.
        """
        terms = rows.withColumns(measures)
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        if self.hot_users:
            terms = self.dealt(terms.groupBy(*by, "user_id", "_salt").agg(*sum_exprs))
        return terms.groupBy(*by, "user_id").agg(*sum_exprs)

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by user, salting hot users.

        Including the input partition id in the salt spreads duplicate rows across partitions and
        stays deterministic on task retries.
        """
        if not self.hot_users:
            return self.dealt(rows)
        salt = pmod(F.hash("movie_id", spark_partition_id()), lit(self.tasks))
        salted = rows.withColumn("_salt", when(self.is_hot(), salt).otherwise(0))
        return self.dealt(salted, "_salt")
