"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries define each job's expected output as directly as possible and are not meant
to scale. They share no code with the jobs, so they provide an independent check.
"""

# Regex character class for Unicode whitespace.
_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CSV_FIELD = '("(?:[^"]|"")*"|(?:[^",][^,]*)?)'
_MOVIE_LINE = f"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$"

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)"
FOLD = "(ts % 10 + 10) % 10"
ORDER_BY_SCORE = "round(score, 6) DESC, movie_id"


def trimmed(expr: str) -> str:
    """Strip leading and trailing whitespace from a string expression."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def usable(table: str, condition: str = "true") -> str:
    """Select the valid rows of a ratings table that satisfy ``condition``."""
    return f"(SELECT user_id, movie_id, rating, ts FROM {table} WHERE {IS_USABLE} AND {condition})"


def latest(ratings: str) -> str:
    """Deduplicate by user and movie, keeping the row with the greatest (ts, rating)."""
    return f"""(
        SELECT * FROM {ratings}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
    )"""


def genre_tokens(movies: str = "movies") -> str:
    """Explode each catalogue row into one row per genre token."""
    return f"""(
        SELECT movie_id, {trimmed("token")} AS genre
        FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS token
              FROM {movies} WHERE genres <> '')
    )"""


def top(relation: str, partition_by: str, order_by: str, k: int) -> str:
    """Select the top ``k`` rows per group, with their rank."""
    return f"""(
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER AS rank
            FROM {relation}
        ) WHERE rank <= {k}
    )"""


def activity(ratings: str, movies: str = "movies") -> str:
    """Aggregate each user's ratings per genre and overall. printf rounds the exact binary value."""
    return f"""(
        SELECT genre, user_id, genre_count, genre_sum, genre_avg, total_count, overall_avg
        FROM (SELECT genre, user_id, count(*) AS genre_count, sum(rating) AS genre_sum,
                     printf('%.1f', sum(rating) / count(*))::DOUBLE AS genre_avg
              FROM {ratings} JOIN {genre_tokens(movies)} USING (movie_id) GROUP BY ALL)
        JOIN (SELECT user_id, count(*) AS total_count,
                     printf('%.1f', sum(rating) / count(*))::DOUBLE AS overall_avg
              FROM {ratings} GROUP BY ALL) USING (user_id)
    )"""


def leaderboard(user_activity: str, metric: str) -> str:
    """Select the top five users per genre by rating count, breaking ties on ``metric``."""
    return f"""
        SELECT genre, rank, user_id, genre_count, {metric}
        FROM {top(user_activity, "genre", f"genre_count DESC, {metric} DESC, user_id", 5)}
    """


def rating_pairs(ratings: str) -> str:
    """Self-join each user's ratings into (x, y) pairs for different movies, in both directions."""
    return f"""(
        SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS x, b.rating AS y
        FROM {ratings} a JOIN {ratings} b USING (user_id) WHERE a.movie_id <> b.movie_id
    )"""


def cosines(pairs: str) -> str:
    """Compute cosine similarity and support for each movie pair with non-zero norms."""
    return f"""(
        SELECT movie_a, movie_b, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity,
               count(*) AS co_raters
        FROM {pairs} GROUP BY ALL HAVING sum(x * x) * sum(y * y) > 0
    )"""


def similarities(ratings: str) -> str:
    """Build the full item-to-item similarity model, with each pair in both directions."""
    return cosines(rating_pairs(ratings))


def order_by_similarity(neighbour_col: str) -> str:
    """Return the ORDER BY expressions that rank a movie's neighbours."""
    return f"round(similarity, 6) DESC, co_raters DESC, {neighbour_col}"


def neighbour_lists(ratings: str) -> str:
    """Select each movie's ten nearest neighbours by similarity."""
    return top(similarities(ratings), "movie_a", order_by_similarity("movie_b"), 10)


def evidence(model: str, profiles: str) -> str:
    """Join each profile rating to that movie's neighbours in the similarity model."""
    return f"""(
        SELECT user_id, movie_a AS source, movie_b AS movie_id, rating, similarity, co_raters
        FROM {profiles} p JOIN {model} ON movie_a = p.movie_id
    )"""


def scores(evidence_rows: str) -> str:
    """Compute the similarity-weighted mean rating for each user and candidate movie."""
    return f"""(
        SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS score,
               sum(similarity) AS weight, count(*) AS evidence_rows,
               count(DISTINCT source) AS sources
        FROM {evidence_rows} GROUP BY ALL HAVING sum(similarity) <> 0
    )"""


def exclude_seen(candidates: str, seen: str) -> str:
    """Filter out candidate movies that the user has already seen."""
    return f"(SELECT * FROM {candidates} ANTI JOIN {seen} USING (user_id, movie_id))"


def top_50_per_user(candidates: str, *extra_cols: str) -> str:
    """Select the 50 highest-scoring movies per user."""
    select_list = ", ".join(["user_id, rank, movie_id, score", *extra_cols])
    return f"SELECT {select_list} FROM {top(candidates, 'user_id', ORDER_BY_SCORE, 50)}"


def validated_rating_lines(table: str) -> str:
    """Parse each line of a ratings export, adding a rejection ``reason`` to invalid lines."""
    return rf"""(
        WITH cleaned AS (SELECT *, {trimmed("line")} AS text FROM {table}),
        split AS (SELECT *, string_split(text, ',') AS fields FROM cleaned),
        typed AS (
            SELECT *, try_cast(fields[1] AS BIGINT) AS user_id,
                   try_cast(fields[2] AS BIGINT) AS movie_id,
                   try_cast(fields[3] AS DOUBLE) AS rating, try_cast(fields[4] AS BIGINT) AS ts
            FROM split
        )
        SELECT *, CASE WHEN coalesce(text, '') = '' THEN 'blank'
                       WHEN len(fields) <> 4 THEN 'bad_shape'
                       WHEN regexp_full_match(text, '-?\d+,-?\d+,-?\d+(\.\d+)?,-?\d+')
                            AND {IS_USABLE} THEN NULL
                       ELSE 'bad_number' END AS reason
        FROM typed
    )"""


def _csv_value(group_index: int) -> str:
    field = f"regexp_extract(text, '{_MOVIE_LINE}', {group_index})"
    return f"""nullif(if({field} ^@ '"', replace({field}[2:-2], '""', '"'), {field}), '')"""


VALIDATED_MOVIE_LINES = rf"""(
    WITH cleaned AS (SELECT *, {trimmed("line")} AS text FROM movie_lines),
    typed AS (
        SELECT *, try_cast(regexp_extract({_csv_value(1)}, '^-?\d+$') AS BIGINT) AS movie_id,
               {_csv_value(2)} AS title, {_csv_value(3)} AS genres
        FROM cleaned
    )
    SELECT *, CASE WHEN coalesce(text, '') = '' THEN 'blank'
                   WHEN NOT regexp_matches(text, '{_MOVIE_LINE}') THEN 'bad_shape'
                   WHEN movie_id IS NULL THEN 'bad_number' END AS reason
    FROM typed
)"""

EXPORTED_RATINGS = (
    f"(SELECT * FROM {validated_rating_lines('rating_lines')} WHERE reason IS NULL)"
)
EXPORTED_MOVIES = f"(SELECT * FROM {VALIDATED_MOVIE_LINES} WHERE reason IS NULL)"
LATEST_EXPORTED_MOVIES = f"""(
    SELECT movie_id, title, genres FROM {top(EXPORTED_MOVIES, "movie_id", "line_id DESC", 1)}
)"""

RATINGS = usable("ratings")
FEED = usable("rating_feed")
PROFILES = usable("profiles", "rating > 0")
LATEST = latest(RATINGS)
CELLS = f"(SELECT DISTINCT user_id, movie_id FROM {RATINGS})"
MOVIE_GENRES = f"(SELECT DISTINCT * FROM {genre_tokens()})"
TITLES = "(SELECT movie_id, max(title) AS title FROM movies GROUP BY ALL)"
MODEL = similarities(RATINGS)

OVERLAPS = f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM {CELLS})
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.audience AS audience_a,
           b.audience AS audience_b, count(*) AS shared_users
    FROM sized a JOIN sized b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL
)"""
