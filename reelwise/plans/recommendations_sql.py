"""DuckDB reference queries for the jobs in `recommendations`."""

from reelwise.plans import common_sql as sql

_EVIDENCE = sql.evidence(sql.MODEL, sql.PROFILES)
_PREDICTIONS = sql.exclude_seen(sql.scores(_EVIDENCE), sql.PROFILES)
_LATEST_PROFILE_RATINGS = sql.latest(sql.PROFILES)
_HOLDOUT = f"""
    training AS (SELECT * FROM {sql.LATEST} WHERE {sql.FOLD} < 8),
    test AS (SELECT * FROM {sql.LATEST} WHERE {sql.FOLD} >= 8)
"""


def _top_50_with_titles(predictions: str) -> str:
    return f"""
        SELECT user_id, rank, movie_id, title, score
        FROM ({sql.top_50_per_user(predictions)}) LEFT JOIN {sql.TITLES} USING (movie_id)
    """


def _recommend_for_raters(ratings: str) -> str:
    scored = sql.scores(sql.evidence(sql.neighbour_lists(ratings), ratings))
    return sql.top_50_per_user(sql.exclude_seen(scored, ratings))


PROFILE_MAP = f"SELECT user_id, movie_id, rating FROM {_LATEST_PROFILE_RATINGS}"

RECOMMEND = _top_50_with_titles(_PREDICTIONS)

RECOMMEND_KNN = f"""
    WITH closest AS (
        SELECT * FROM {_EVIDENCE}
        QUALIFY dense_rank() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY {sql.order_by_similarity("source")}) <= 10
    )
    {_top_50_with_titles(sql.exclude_seen(sql.scores("closest"), sql.PROFILES))}
"""

PREDICT_RATINGS = (
    f"SELECT user_id, movie_id, score, weight, evidence_rows FROM {_PREDICTIONS}"
)

RECOMMEND_ALL_USERS = _recommend_for_raters(sql.RATINGS)

RECOMMENDATION_REASONS = f"""
    WITH shares AS (
        SELECT user_id, rank, movie_id, score, source AS reason_movie_id,
               sum(similarity * rating) / max(weight) AS contribution
        FROM ({sql.top_50_per_user(_PREDICTIONS, "weight")}) JOIN {_EVIDENCE} USING (user_id, movie_id)
        GROUP BY ALL
    )
    SELECT * FROM shares
    QUALIFY row_number() OVER (PARTITION BY user_id, rank
                               ORDER BY round(contribution, 6) DESC, reason_movie_id) = 1
"""

RECOMMEND_BY_GENRE = f"""
    WITH shelved AS (SELECT * FROM {_PREDICTIONS} JOIN {sql.MOVIE_GENRES} USING (movie_id))
    SELECT user_id, genre, rank, movie_id, score
    FROM {sql.top("shelved", "user_id, genre", sql.ORDER_BY_SCORE, 5)}
"""

RECOMMEND_WITH_FALLBACK = f"""
    WITH supported AS (SELECT * FROM {_EVIDENCE} WHERE co_raters >= 5),
    personal AS (SELECT * FROM {sql.scores("supported")} WHERE sources >= 3),
    offers AS (
        SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM {sql.RATINGS})) AS movie_id
        FROM (SELECT DISTINCT user_id FROM profiles WHERE user_id IS NOT NULL)
    ),
    judged AS (
        SELECT user_id, movie_id, score, if(score IS NULL, 'popular', 'personal') AS source,
               coalesce(round(score, 6), popularity) AS merit
        FROM {sql.exclude_seen("offers", sql.PROFILES)}
        JOIN (SELECT movie_id, count(*) AS popularity FROM {sql.RATINGS} GROUP BY ALL)
        USING (movie_id)
        LEFT JOIN personal USING (user_id, movie_id)
    )
    SELECT user_id, rank, movie_id, source, score
    FROM {sql.top("judged", "user_id", "score IS NULL, merit DESC, movie_id", 50)}
"""

RECOMMEND_FROM_GENRE_TASTE = f"""
    WITH weights AS (
        SELECT user_id, genre, sum(rating) AS weight,
               sum(sum(rating) ** 2) OVER (PARTITION BY user_id) AS squares
        FROM {sql.PROFILES} JOIN {sql.MOVIE_GENRES} USING (movie_id) GROUP BY user_id, genre
    ),
    unrated AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS genre_count
        FROM {sql.MOVIE_GENRES} ANTI JOIN {sql.RATINGS} USING (movie_id)
    ),
    scored AS (
        SELECT user_id, movie_id, sum(weight) / sqrt(max(genre_count * squares)) AS score
        FROM weights JOIN unrated USING (genre) GROUP BY ALL
    )
    {sql.top_50_per_user(sql.exclude_seen("scored", sql.PROFILES))}
"""

RECOMMEND_USER_BASED = f"""
    WITH likeness AS (
        SELECT own.user_id, other.user_id AS peer, count(*) AS common,
               sum(own.rating * other.rating)
                   / nullif(sqrt(sum(own.rating ** 2) * sum(other.rating ** 2)), 0) AS similarity
        FROM {_LATEST_PROFILE_RATINGS} own JOIN {sql.LATEST} other USING (movie_id)
        GROUP BY ALL HAVING common >= 3 AND similarity > 0
    ),
    peers AS {sql.top("likeness", "user_id", "round(similarity, 6) DESC, common DESC, peer", 50)},
    scored AS (
        SELECT peers.user_id, movie_id, sum(similarity * rating) / sum(similarity) AS score,
               count(*) AS voters
        FROM peers JOIN {sql.LATEST} other ON other.user_id = peer GROUP BY ALL
    ),
    candidates AS {sql.exclude_seen("scored", sql.PROFILES)}
    SELECT user_id, rank, movie_id, score, voters
    FROM {sql.top("candidates", "user_id", "round(score, 6) DESC, voters DESC, movie_id", 50)}
"""

RECOMMEND_SLOPE_ONE = f"""
    WITH scored AS (
        SELECT own.user_id, movie_b AS movie_id, avg(rating + y - x) AS score, count(*) AS votes
        FROM {_LATEST_PROFILE_RATINGS} own JOIN {sql.rating_pairs(sql.LATEST)} ON movie_a = own.movie_id
        GROUP BY ALL HAVING votes >= 5
    )
    {sql.top_50_per_user(sql.exclude_seen("scored", sql.PROFILES), "votes")}
"""

HOLDOUT_ERROR_BY_NEIGHBOURS = f"""
    WITH {_HOLDOUT},
    sizes AS (SELECT unnest([1, 5, 10, 20, 50]) AS k),
    clues AS (
        SELECT clue.*, test.rating AS truth
        FROM test JOIN {sql.evidence(sql.similarities("training"), "training")} clue
        USING (user_id, movie_id)
    ),
    errors AS (
        SELECT k, sum(similarity * rating) / nullif(sum(similarity), 0) - truth AS error
        FROM {sql.top("clues", "user_id, movie_id", sql.order_by_similarity("source"), 50)}
        JOIN sizes ON rank <= k GROUP BY k, user_id, movie_id, truth
    )
    SELECT k, (SELECT count(*) FROM test) AS test_count, count(error) AS predicted_count,
           avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
    FROM sizes LEFT JOIN errors USING (k) GROUP BY k
"""

HOLDOUT_RANKING_QUALITY = f"""
    WITH {_HOLDOUT}
    SELECT user_id, count(*) AS relevant, count(rank) AS hits, min(rank) AS first_hit_rank
    FROM test LEFT JOIN ({_recommend_for_raters("training")}) USING (user_id, movie_id)
    WHERE rating >= 4 GROUP BY ALL
"""

RECOMMENDATION_EXPOSURE = f"""
    WITH lists AS {sql.neighbour_lists(sql.RATINGS)},
    offers AS {sql.exclude_seen(sql.evidence("lists", sql.RATINGS), sql.RATINGS)}
    SELECT id AS movie_id,
           (SELECT count(*) FROM {sql.RATINGS} WHERE movie_id = id) AS rating_count,
           (SELECT count(*) FROM lists WHERE movie_b = id) AS listed_by,
           (SELECT count(DISTINCT user_id) FROM offers WHERE movie_id = id) AS reachable_users
    FROM (SELECT DISTINCT movie_id AS id FROM movies)
"""
