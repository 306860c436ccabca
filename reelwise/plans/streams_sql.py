"""DuckDB reference queries for the output of the `streams` jobs after all input is consumed."""

from reelwise.plans import common_sql as sql

_ON_TIME_RATINGS = sql.usable(
    "rating_feed", "epoch_us(arrived_at) <= (ts::HUGEINT + 86400) * 1000000"
)

FILE_LEDGER = f"""
    SELECT file_name, count(*) - count(reason) AS accepted_count, count(reason) AS rejected_count,
           min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
    FROM {sql.validated_rating_lines("rating_lines")} GROUP BY ALL
"""

DISTINCT_RATINGS = f"SELECT DISTINCT * FROM {sql.FEED}"

GENRE_LEADERS = sql.leaderboard(sql.activity(sql.FEED), "genre_avg")

GENRE_HOURS = f"""
    SELECT genre, ts - (ts % 3600 + 3600) % 3600 AS hour_start, count(*) AS rating_count,
           avg(rating) AS mean_rating
    FROM {_ON_TIME_RATINGS} JOIN {sql.genre_tokens()} USING (movie_id) GROUP BY ALL
"""

TRENDING_MOVIES = f"""
    WITH windowed AS (
        SELECT *, ts - (ts % 21600 + 21600) % 21600 - 21600 * unnest(range(4)) AS window_start
        FROM {_ON_TIME_RATINGS}
    ),
    counted AS (
        SELECT window_start, movie_id, count(*) AS rating_count, avg(rating) AS mean_rating
        FROM windowed GROUP BY ALL
    )
    SELECT window_start, rank, movie_id, rating_count, mean_rating
    FROM {sql.top("counted", "window_start", "rating_count DESC, movie_id", 5)}
"""

USER_STATISTICS = f"""
    SELECT user_id, count(*) AS movie_count, avg(rating) AS mean_rating, max(ts) AS last_ts
    FROM {sql.latest(sql.FEED)} GROUP BY ALL
"""

RATING_SESSIONS = f"""
    WITH paused AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM {_ON_TIME_RATINGS}
    ),
    numbered AS (
        SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
        FROM paused
    )
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rating_count,
           avg(rating) AS mean_rating
    FROM numbered GROUP BY user_id, sitting
"""

LIVE_SIMILARITIES = (
    f"SELECT * FROM {sql.similarities(sql.FEED)} WHERE movie_a < movie_b"
)

LIVE_RECOMMENDATIONS = f"""
    WITH tastes AS {sql.usable("rating_feed", "rating > 0")},
    scored AS {sql.scores(sql.evidence(sql.neighbour_lists(sql.RATINGS), "tastes"))}
    {sql.top_50_per_user(sql.exclude_seen(sql.exclude_seen("scored", "tastes"), sql.RATINGS))}
"""
