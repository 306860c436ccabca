"""DuckDB reference queries for the exact (non-approximate) jobs in `archive`."""

from reelwise.plans import common_sql as sql

RATING_COUNT = f"""
    SELECT count(*) AS rating_count, (SELECT count(*) FROM ratings) - count(*) AS skipped_count,
           count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
           count(DISTINCT (user_id, movie_id)) AS cell_count
    FROM {sql.RATINGS}
"""

TIMESTAMP_BUCKET = f"""
    SELECT ({sql.FOLD})::INTEGER AS bucket, count(*) AS rating_count,
           count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
           avg(rating) AS mean_rating
    FROM {sql.RATINGS} GROUP BY ALL
"""

USER_MEANS = f"""
    SELECT user_id, count(*) AS total_count, sum(rating) AS total_sum,
           printf('%.1f', sum(rating) / count(*))::DOUBLE AS overall_avg
    FROM {sql.RATINGS} GROUP BY ALL
"""

MOVIE_RATING_STATS = f"""
    SELECT movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalogue,
           count(rating) AS rating_count, count(DISTINCT user_id) AS user_count,
           avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
           median(rating) AS median_rating
    FROM (SELECT * FROM {sql.RATINGS}
          FULL JOIN (SELECT DISTINCT movie_id FROM movies) USING (movie_id))
    GROUP BY movie_id
"""

RATINGS_AUDIT = f"""
    WITH used AS {sql.RATINGS}
    SELECT 'incomplete_rows' AS finding, count(*) - (SELECT count(*) FROM used) AS total
    FROM ratings
    UNION ALL SELECT 'off_scale_rows', count(*) FROM used
    WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'repeated_rows', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
    FROM used
    UNION ALL SELECT 'rated_again_pairs', count(*)
    FROM (SELECT 1 FROM used GROUP BY user_id, movie_id HAVING count(DISTINCT (rating, ts)) > 1)
    UNION ALL SELECT 'unknown_movie_rows', count(*) FROM used ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_movies', count(*)
    FROM (SELECT 1 FROM movies GROUP BY movie_id HAVING count(*) > 1)
    UNION ALL SELECT 'genreless_movies', count(*)
    FROM (SELECT 1 FROM movies GROUP BY movie_id HAVING bool_and(coalesce(genres, '') = ''))
    UNION ALL SELECT 'unrated_movies', count(DISTINCT movie_id)
    FROM movies ANTI JOIN used USING (movie_id)
"""

RATING_BURSTS = f"""
    WITH dated AS (
        SELECT *, floor(ts / 86400)::BIGINT AS epoch_day,
               count(DISTINCT movie_id) OVER (PARTITION BY user_id) = 1 AS is_lone
        FROM {sql.RATINGS}
    ),
    days AS (
        SELECT movie_id, epoch_day, count(*) AS rating_count, avg(rating) AS mean_rating,
               count(DISTINCT user_id) FILTER (is_lone) AS lone_users
        FROM dated GROUP BY ALL HAVING count(*) >= 20
    ),
    compared AS (
        SELECT *, (SELECT count(*) FROM dated WHERE dated.movie_id = days.movie_id
                   AND days.epoch_day - dated.epoch_day BETWEEN 1 AND 28) AS prior_count
        FROM days
    )
    SELECT movie_id, epoch_day, rating_count, prior_count, mean_rating, lone_users
    FROM compared WHERE 28 * rating_count >= 10 * prior_count
"""

USER_HISTORIES = f"""
    SELECT user_id, count(*) AS rating_count,
           list(struct_pack(movie_id, rating) ORDER BY movie_id, rating) AS history
    FROM {sql.RATINGS} GROUP BY ALL HAVING count(*) > 1
"""

USER_HISTORY_PAGES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY ts DESC, movie_id DESC, rating DESC) AS number
        FROM (SELECT DISTINCT * FROM {sql.RATINGS})
    )
    SELECT user_id, (number + 99) // 100 AS page,
           list(struct_pack(ts, movie_id, rating) ORDER BY number) AS entries
    FROM numbered GROUP BY ALL
"""

_BIAS_PASSES = "".join(f""",
    movies_{i} AS MATERIALIZED (
        SELECT movie_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 25) AS bias
        FROM cells JOIN users_{i - 1} USING (user_id) GROUP BY movie_id
    ),
    users_{i} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM cells JOIN movies_{i} USING (movie_id) GROUP BY user_id
    )""" for i in range(1, 11))

RATING_BIASES = f"""
    WITH cells AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM {sql.LATEST}),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM cells){_BIAS_PASSES}
    SELECT kind, entity_id, n AS rating_count, bias + (SELECT max(mean) FROM cells) AS baseline
    FROM (SELECT 'user' AS kind, user_id AS entity_id, n, bias FROM users_10
          UNION ALL SELECT 'movie', movie_id, n, bias FROM movies_10)
"""

_REWEIGHTING_PASSES = "".join(f""",
    weights_{i} AS MATERIALIZED (
        SELECT user_id, 1 / (0.25 + avg((rating - value) ** 2)) AS weight
        FROM cells JOIN values_{i - 1} USING (movie_id) GROUP BY user_id
    ),
    values_{i} AS MATERIALIZED (
        SELECT movie_id, sum(weight * rating) / sum(weight) AS value
        FROM cells JOIN weights_{i} USING (user_id) GROUP BY movie_id
    )""" for i in range(1, 11))

ROBUST_MOVIE_MEANS = f"""
    WITH cells AS MATERIALIZED {sql.LATEST},
    values_0 AS (
        SELECT movie_id, count(*) AS user_count, avg(rating) AS value FROM cells GROUP BY movie_id
    ){_REWEIGHTING_PASSES}
    SELECT movie_id, user_count, values_0.value AS plain_mean, values_10.value AS robust_mean
    FROM values_0 JOIN values_10 USING (movie_id)
"""
