"""DuckDB reference queries for the exact (non-approximate) jobs in `genres`."""

from reelwise.plans import common_sql as sql

_RATINGS_WITH_YEAR = f"""(
    SELECT *, year(DATE '1970-01-01' + floor(ts / 86400)::INTEGER)::INTEGER AS rating_year
    FROM {sql.RATINGS} WHERE ts BETWEEN -62135596800 AND 253402300799
)"""

_ACTIVITY = sql.activity(sql.RATINGS)

EXPLODE_GENRES = f"SELECT * FROM {sql.genre_tokens()}"

GENRE_USER_STATS = f"SELECT * FROM {_ACTIVITY}"

TOP_USERS_BY_GENRE = f"""
    SELECT genre, rank, user_id, genre_count
    FROM {sql.top(_ACTIVITY, "genre", "genre_count DESC, user_id", 5)}
"""

TOP_USER_PER_GENRE = (
    f"SELECT * EXCLUDE (rank) FROM ({TOP_USERS_BY_GENRE}) WHERE rank = 1"
)

NESTED_LEADERBOARDS = f"""
    WITH activity AS {_ACTIVITY},
    entries AS (
        SELECT 'count' AS board, 0 AS metric, * FROM activity
        UNION ALL SELECT 'total', total_count, * FROM activity
        UNION ALL SELECT 'genre_mean', genre_avg, * FROM activity
        UNION ALL SELECT 'overall_mean', overall_avg, * FROM activity
    )
    SELECT board, genre, list(user_id ORDER BY rank) AS user_ids,
           list(genre_count ORDER BY rank) AS genre_counts
    FROM {sql.top("entries", "board, genre", "genre_count DESC, metric DESC, user_id", 5)}
    GROUP BY ALL
"""

YEARLY_GENRE_LEADERS = f"""
    WITH places AS (
        SELECT genre, rating_year, user_id, count(*) AS genre_count,
               row_number() OVER (PARTITION BY genre, rating_year
                                  ORDER BY count(*) DESC, user_id) AS place
        FROM {_RATINGS_WITH_YEAR} JOIN {sql.genre_tokens()} USING (movie_id)
        GROUP BY genre, rating_year, user_id
    )
    SELECT now.genre, now.rating_year, now.place::INTEGER AS rank, now.user_id, now.genre_count,
           earlier.place AS previous_rank
    FROM places now LEFT JOIN places earlier
      ON earlier.genre = now.genre AND earlier.user_id = now.user_id
     AND earlier.rating_year = now.rating_year - 1
    WHERE now.place <= 5
"""

TOP_MOVIES_BY_GENRE = f"""
    WITH scored AS (
        SELECT movie_id, count(*) AS rating_count,
               (sum(rating) + 25 * (SELECT avg(rating) FROM {sql.RATINGS}))
                   / (count(*) + 25) AS score
        FROM {sql.RATINGS} GROUP BY movie_id
    ),
    listed AS (
        SELECT * FROM scored
        JOIN {sql.MOVIE_GENRES} USING (movie_id) JOIN {sql.TITLES} USING (movie_id)
    )
    SELECT genre, rank, movie_id, title, rating_count, score
    FROM {sql.top("listed", "genre", sql.ORDER_BY_SCORE, 5)}
"""

GENRE_YEAR_TOTALS = f"""
    WITH periods AS (SELECT *, unnest([rating_year::VARCHAR, 'all']) AS period FROM {_RATINGS_WITH_YEAR}),
    sized AS (SELECT *, count(*) OVER (PARTITION BY period) AS period_count FROM periods)
    SELECT genre, period, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
           avg(rating) AS mean_rating, count(*) / max(period_count) AS share
    FROM sized JOIN {sql.genre_tokens()} USING (movie_id) GROUP BY ALL
"""
