"""DuckDB reference queries for the jobs in `movie_pairs`."""

from reelwise.plans import common_sql as sql

ITEM_COSINE = f"SELECT * FROM {sql.MODEL} WHERE movie_a < movie_b"

NEIGHBOUR_LISTS = f"""
    SELECT movie_a, rank, movie_b, similarity, co_raters FROM {sql.neighbour_lists(sql.RATINGS)}
"""

PAIRS_FROM_PROFILE = (
    f"{ITEM_COSINE} AND movie_a IN (SELECT movie_id FROM {sql.PROFILES})"
)

PAIRS_TO_PROFILE = f"{ITEM_COSINE} AND movie_b IN (SELECT movie_id FROM {sql.PROFILES})"

TOP_NEIGHBOURS = f"""
    WITH candidates AS (
        SELECT * FROM {sql.MODEL}
        JOIN (SELECT DISTINCT user_id, movie_id AS movie_b FROM {sql.PROFILES}) USING (movie_b)
    )
    SELECT user_id, movie_a, rank, movie_b, similarity, co_raters
    FROM {sql.top("candidates", "user_id, movie_a", sql.order_by_similarity("movie_b"), 10)}
"""

PAIR_RATING_VECTORS = f"""
    SELECT movie_a, movie_b, count(*) AS co_raters,
           list(struct_pack(rating_a := x, rating_b := y) ORDER BY x, y) AS rating_pairs
    FROM {sql.rating_pairs(sql.RATINGS)} WHERE movie_a < movie_b GROUP BY ALL
"""

FIRST_CO_RATED_PAIR = f"""
    WITH opening AS {sql.top(sql.RATINGS, "user_id", "ts, movie_id, rating", 2)}
    SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b,
           a.rating AS rating_a, b.rating AS rating_b
    FROM opening a JOIN opening b USING (user_id) WHERE a.rank = 1 AND b.rank = 2
"""


def _centred_cosine(x: str, y: str) -> str:
    cosine = f"sum({x} * {y}) / sqrt(sum({x} * {x}) * sum({y} * {y}))"
    return f"""CASE WHEN least(sum({x} * {x}), sum({y} * {y})) < 1e-12 THEN NULL
                    WHEN abs({cosine}) < 1e-7 THEN 0 ELSE {cosine} END"""


ITEM_CENTRED_SIMILARITY = f"""
    WITH centred AS (
        SELECT movie_a, movie_b, x - user_mean AS user_x, y - user_mean AS user_y,
               x - avg(x) OVER pair AS pair_x, y - avg(y) OVER pair AS pair_y
        FROM {sql.rating_pairs(sql.LATEST)}
        JOIN (SELECT user_id, avg(rating) AS user_mean FROM {sql.LATEST} GROUP BY ALL)
        USING (user_id)
        WHERE movie_a < movie_b WINDOW pair AS (PARTITION BY movie_a, movie_b)
    )
    SELECT movie_a, movie_b, count(*) AS co_raters,
           {_centred_cosine("user_x", "user_y")} AS adjusted_cosine,
           {_centred_cosine("pair_x", "pair_y")} AS pearson
    FROM centred GROUP BY ALL HAVING count(*) >= 3
"""

WELL_SUPPORTED_COSINES = f"""
    SELECT movie_a, movie_b, similarity
    FROM {sql.similarities(sql.LATEST)} WHERE movie_a < movie_b AND co_raters >= 20
"""

ALSO_RATED = f"""
    WITH measured AS (
        SELECT *, shared_users / (audience_a + audience_b - shared_users) AS jaccard,
               shared_users / audience_a AS confidence,
               shared_users * (SELECT count(DISTINCT user_id) FROM {sql.RATINGS})
                   / (audience_a * audience_b) AS lift
        FROM {sql.OVERLAPS} WHERE shared_users >= 2
    )
    SELECT movie_a, rank, movie_b, shared_users, jaccard, confidence, lift
    FROM {sql.top("measured", "movie_a", "jaccard DESC, shared_users DESC, movie_b", 10)}
"""

HEAVY_PAIRS = f"""
    SELECT movie_a, movie_b, shared_users FROM {sql.OVERLAPS}
    WHERE movie_a < movie_b
      AND 500 * shared_users >= (SELECT count(DISTINCT user_id) FROM {sql.RATINGS})
"""

FREQUENT_MOVIE_SETS = f"""
    WITH RECURSIVE likes AS (SELECT user_id, movie_id FROM {sql.LATEST} WHERE rating >= 4),
    held(user_id, members, user_count) AS (
        SELECT user_id, [movie_id], 0::BIGINT FROM likes
        UNION ALL
        SELECT user_id, list_append(members, movie_id),
               count(*) OVER (PARTITION BY members, movie_id) AS holders
        FROM held JOIN likes USING (user_id) WHERE movie_id > members[-1] AND len(members) < 4
        QUALIFY holders >= 10 AND 2000 * holders >= (SELECT count(DISTINCT user_id) FROM likes)
    )
    SELECT DISTINCT array_to_string(members, ',') AS movie_set, len(members)::INTEGER AS set_size,
           user_count
    FROM held WHERE len(members) > 1
"""

NEXT_MOVIES = f"""
    WITH steps AS (
        SELECT movie_id AS movie_a,
               lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(ts), movie_id) AS movie_b
        FROM {sql.RATINGS} GROUP BY user_id, movie_id
    ),
    counted AS (
        SELECT movie_a, movie_b, count(*) AS step_count,
               count(*) / sum(count(*)) OVER (PARTITION BY movie_a) AS share
        FROM steps WHERE movie_b IS NOT NULL GROUP BY movie_a, movie_b
    )
    SELECT movie_a, rank, movie_b, step_count, share
    FROM {sql.top("counted", "movie_a", "step_count DESC, movie_b", 5)}
"""
