"""DuckDB reference queries for the jobs in `ingest`."""

from reelwise.plans import common_sql as sql

READ_RATINGS = f"SELECT user_id, movie_id, rating, ts FROM {sql.EXPORTED_RATINGS}"

READ_MOVIES = f"SELECT movie_id, title, genres FROM {sql.EXPORTED_MOVIES}"

REJECTED_LINES = f"""
    SELECT * FROM (
        SELECT 'rating_lines' AS source, line_id, line, reason
        FROM {sql.validated_rating_lines("rating_lines")}
        UNION ALL
        SELECT 'movie_lines', line_id, line, reason FROM {sql.VALIDATED_MOVIE_LINES}
        UNION ALL
        SELECT 'profile_lines', line_id, line, reason
        FROM {sql.validated_rating_lines("profile_lines")}
    ) WHERE reason IS NOT NULL
"""
