"""DuckDB reference queries for the jobs in `graphs`."""

from reelwise.plans import common_sql as sql

DENSE_CORE = f"""
    WITH RECURSIVE peeled(pass, user_id, movie_id, rating, is_settled) AS (
        SELECT 0, user_id, movie_id, rating, false FROM {sql.LATEST}
        UNION ALL
        SELECT pass + 1, user_id, movie_id, rating, bool_and(stays) OVER ()
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                              count(*) OVER (PARTITION BY movie_id)) >= 5 AS stays
              FROM peeled WHERE NOT is_settled)
        QUALIFY stays
    )
    SELECT user_id, movie_id, rating FROM peeled WHERE is_settled
"""

MOVIE_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT * FROM {sql.OVERLAPS}
        WHERE shared_users >= 3 AND 5 * shared_users >= audience_a + audience_b - shared_users
    ),
    connected(movie_id, other) AS (
        SELECT movie_id, movie_id FROM {sql.RATINGS}
        UNION
        SELECT movie_id, movie_b FROM connected JOIN links ON movie_a = other
    )
    SELECT movie_id, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
"""

_PAGERANK_STEPS = "".join(f""",
    ranks_{i} AS MATERIALIZED (
        SELECT movie_id, n, is_dangling, 0.15 / n + 0.85 * (
                   coalesce(inflow, 0) + sum(if(is_dangling, value, 0)) OVER () / n) AS value
        FROM ranks_{i - 1} LEFT JOIN (
            SELECT movie_b AS movie_id, sum(value / link_count) AS inflow
            FROM links JOIN ranks_{i - 1} ON movie_a = movie_id GROUP BY movie_b
        ) USING (movie_id)
    )""" for i in range(1, 21))

MOVIE_PAGERANK = f"""
    WITH links AS MATERIALIZED (
        SELECT movie_a, movie_b, count(*) OVER (PARTITION BY movie_a) AS link_count
        FROM {sql.neighbour_lists(sql.RATINGS)}
    ),
    ranks_0 AS MATERIALIZED (
        SELECT movie_id, count(*) OVER () AS n, 1 / count(*) OVER () AS value,
               movie_id NOT IN (SELECT movie_a FROM links) AS is_dangling
        FROM (SELECT DISTINCT movie_id FROM {sql.RATINGS})
    ){_PAGERANK_STEPS}
    SELECT movie_id, value AS pagerank FROM ranks_20
"""

_WALK_STEPS = "".join(f""",
    walk_{i} AS MATERIALIZED (
        SELECT user_id, movie_id, sum(score) AS score FROM (
            SELECT user_id, movie_id, 0.3 * score AS score FROM walk_0
            UNION ALL
            SELECT user_id, movie_id, 0.7 * mass / movie_count
            FROM (SELECT user_id, rater, sum(score / audience) AS mass
                  FROM walk_{i - 1} JOIN links USING (movie_id) GROUP BY ALL)
            JOIN links USING (rater)
        ) GROUP BY ALL
    )""" for i in range(1, 11))

RECOMMEND_RANDOM_WALK = f"""
    WITH links AS MATERIALIZED (
        SELECT user_id AS rater, movie_id, count(*) OVER (PARTITION BY movie_id) AS audience,
               count(*) OVER (PARTITION BY user_id) AS movie_count
        FROM {sql.CELLS}
    ),
    walk_0 AS MATERIALIZED (
        SELECT user_id, movie_id,
               sum(rating) / sum(sum(rating)) OVER (PARTITION BY user_id) AS score
        FROM {sql.PROFILES} SEMI JOIN links USING (movie_id) GROUP BY user_id, movie_id
    ){_WALK_STEPS},
    candidates AS {sql.exclude_seen("walk_10", sql.PROFILES)}
    SELECT user_id, rank, movie_id, score
    FROM {sql.top("candidates", "user_id", "round(score, 12) DESC, movie_id", 50)}
"""

PROFILE_REACH = f"""
    WITH RECURSIVE links AS MATERIALIZED {sql.OVERLAPS},
    reached(user_id, movie_id, hops) USING KEY (user_id, movie_id) AS (
        SELECT DISTINCT user_id, movie_id, 0
        FROM {sql.PROFILES} SEMI JOIN {sql.RATINGS} USING (movie_id)
        UNION ALL
        SELECT * FROM (SELECT DISTINCT user_id, movie_b AS movie_id, hops + 1 AS hops
                       FROM reached JOIN links ON movie_a = reached.movie_id)
        ANTI JOIN recurring.reached USING (user_id, movie_id)
    ),
    targets AS (
        SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM {sql.RATINGS})) AS movie_id
        FROM (SELECT DISTINCT user_id FROM {sql.PROFILES})
    )
    SELECT user_id, coalesce(hops, -1) AS hops, count(*) AS movie_count
    FROM targets LEFT JOIN reached USING (user_id, movie_id) GROUP BY ALL
"""
