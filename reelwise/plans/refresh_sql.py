"""DuckDB reference queries for the jobs in `refresh`, each written as a full recomputation."""

from reelwise.plans import common_sql as sql

_ALL_RATINGS = f"({sql.RATINGS} UNION ALL {sql.FEED})"

UPSERT_LATEST_RATINGS = f"""
    SELECT user_id, movie_id, now.rating, now.ts,
           CASE WHEN earlier.ts IS NULL THEN 'inserted'
                WHEN (now.ts, now.rating) > (earlier.ts, earlier.rating) THEN 'updated'
                ELSE 'kept' END AS status
    FROM {sql.latest(_ALL_RATINGS)} now LEFT JOIN {sql.LATEST} earlier USING (user_id, movie_id)
"""

MERGE_CATALOGUE = f"""
    WITH cleaned AS (
        SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies
    ),
    earlier AS {sql.top("cleaned", "movie_id", "title DESC NULLS LAST, genres DESC NULLS LAST", 1)}
    SELECT movie_id,
           if(now.movie_id IS NULL, earlier.title, now.title) AS title,
           if(now.movie_id IS NULL, earlier.genres, now.genres) AS genres,
           CASE WHEN earlier.movie_id IS NULL THEN 'added'
                WHEN now.movie_id IS NULL THEN 'absent'
                WHEN now.title IS NOT DISTINCT FROM earlier.title
                 AND now.genres IS NOT DISTINCT FROM earlier.genres THEN 'same'
                ELSE 'changed' END AS status
    FROM earlier FULL JOIN {sql.LATEST_EXPORTED_MOVIES} now USING (movie_id)
"""

REFRESH_GENRE_LEADERS = f"""
    SELECT now.*, coalesce(added.genre_count, 0) AS added_count, earlier.rank AS previous_rank
    FROM ({sql.leaderboard(sql.activity(_ALL_RATINGS), "total_count")}) now
    LEFT JOIN {sql.activity(sql.FEED)} added USING (genre, user_id)
    LEFT JOIN ({sql.leaderboard(sql.activity(sql.RATINGS), "total_count")}) earlier
    USING (genre, user_id)
"""

REFRESH_ITEM_COSINE = f"""
    WITH support AS (
        SELECT movie_a, movie_b, count(*) AS pairs FROM {sql.rating_pairs(sql.RATINGS)} GROUP BY ALL
    )
    SELECT now.*, earlier.similarity AS previous_similarity,
           coalesce(pairs, 0) AS previous_co_raters
    FROM {sql.similarities(_ALL_RATINGS)} now
    LEFT JOIN {sql.MODEL} earlier USING (movie_a, movie_b)
    LEFT JOIN support USING (movie_a, movie_b)
    WHERE movie_a < movie_b AND now.co_raters > coalesce(pairs, 0)
"""
