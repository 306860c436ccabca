"""DuckDB reference queries for the jobs in `csv_reports`."""

from reelwise.plans import common_sql as sql

_ACTIVITY = sql.activity(sql.EXPORTED_RATINGS, sql.EXPORTED_MOVIES)

_PROFILE = f"""(
    SELECT 0 AS user_id, movie_id, rating
    FROM {sql.validated_rating_lines("profile_lines")} WHERE reason IS NULL AND rating > 0
)"""

TOP_USERS_WITH_TOTAL = sql.leaderboard(_ACTIVITY, "total_count")

TOP_USERS_WITH_GENRE_MEAN = sql.leaderboard(_ACTIVITY, "genre_avg")

TOP_USERS_WITH_OVERALL_MEAN = sql.leaderboard(_ACTIVITY, "overall_avg")

RECOMMENDATION_REPORT = rf"""
    WITH exported AS {sql.EXPORTED_RATINGS},
    scored AS {sql.scores(sql.evidence(sql.similarities("exported"), _PROFILE))},
    best AS ({sql.top_50_per_user(sql.exclude_seen("scored", _PROFILE))})
    SELECT rank, movie_id, title, score,
           regexp_replace(printf('%2d: %s', rank, coalesce(title, movie_id::VARCHAR)),
                          '[^\x00-\x7f]', '', 'g') AS line
    FROM best LEFT JOIN {sql.LATEST_EXPORTED_MOVIES} USING (movie_id)
"""

RECOMMEND_AS_WRITTEN = f"""
    WITH opening AS {sql.top(sql.EXPORTED_RATINGS, "user_id", "line_id", 2)},
    pairs AS (
        SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS x, b.rating AS y
        FROM opening a JOIN opening b USING (user_id)
        WHERE a.rank = 1 AND b.rank = 2 AND a.movie_id <> b.movie_id
    ),
    best AS ({sql.top_50_per_user(sql.scores(sql.evidence(sql.cosines("pairs"), _PROFILE)))})
    SELECT rank, movie_id, title, score
    FROM best LEFT JOIN {sql.LATEST_EXPORTED_MOVIES} USING (movie_id)
"""
