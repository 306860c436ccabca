"""A small ratings dataset covering edge cases. All data, including the deliberately malformed
lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

MAX_ID = 2**63 - 1
CRAWLER_USER_ID = 7_000_000_000
NEW_YEAR_TS = 1_704_067_200

_MOVIE_IDS = [-5, 0, *range(1, 28), MAX_ID]
_RATING_VALUES = [-1.0, 0.0, 0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0, 9.0]
_GENRES = [
    "Heist",
    "heist",
    " Quest",
    "Quest\xa0",
    "\tÉpopée",
    "",
    "(none given)",
    "Kids' / 1%",
]
_TITLES = ["Plain", "Velmok, The", 'Say "Hi"', " padded ", "Café 🎞", "", None]

_UNUSABLE_RATINGS = [
    (None, 1, 4.0, 10),
    (1, None, 4.0, 10),
    (1, 1, None, 10),
    (1, 1, 4.0, None),
    (1, 2, float("nan"), 10),
    (1, 3, float("inf"), 10),
    (2, 3, float("-inf"), 10),
]

_EDGE_CASE_RATING_LINES = [
    None,
    "",
    " \t",
    "user,movie,rating,time",
    "1,2,4.0",
    "1,2,4.0,5,6",
    "1,2,,5",
    "1,2,NaN,5",
    "1,2,4.,5",
    "1,2,1e1,5",
    "+1,2,4,5",
    "1, 2,4,5",
    '"1",2,4,5',
    "1,2\r,4,5",
    "1,2,4,5\n1,3,4,5",
    "9223372036854775808,2,4,5",
    f"1,2,{'9' * 400},5",
    "-9223372036854775808,2,4,-5",
    f"\xa0 {'0' * 30}1,002,4.50,5\r",
]

_EDGE_CASE_MOVIE_LINES = [
    None,
    "",
    "id,title,genres",
    "4,Short",
    "4,Long,Heist,extra",
    '4,"Unclosed,Heist',
    '4,"Closed" early,Heist',
    ",Nameless,Heist",
    "4 ,Padded id,Heist",
    "99999999999999999999,Huge,Heist",
    '500,Inner "quote",Heist',
    '"501","",""',
    " 0502,,Quest||Heist\r",
    '503,"' + 'a, ""b"" ' * 3000 + '",Heist',
]


def make_tables(seed=7):
    """Generate the rows of all seven tables, keyed by table name."""
    rng = random.Random(seed)
    ratings = _make_ratings(rng)
    rating_lines = [
        _to_csv_line(row) for row in ratings if row not in _UNUSABLE_RATINGS
    ] + _EDGE_CASE_RATING_LINES
    rng.shuffle(rating_lines)
    file_names = ["a.csv", "b c+d%20é=.csv", "_hidden", "sub/folder.csv", "007", ""]
    numbered_lines = [
        (n * 3, rng.choice(file_names), line) for n, line in enumerate(rating_lines)
    ]
    rng.shuffle(numbered_lines)
    profile_lines = [
        _to_csv_line((n % 2, _MOVIE_IDS[n], rng.choice(_RATING_VALUES), 5))
        for n in range(16)
    ]
    return {
        "ratings": ratings,
        "movies": [*_movies(rng), (4000, "Not exported", "Quest")],
        "profiles": _make_profiles(rng),
        "rating_feed": _make_feed(rng, ratings),
        "rating_lines": [*numbered_lines, (-1, "all bad.csv", "x")],
        "movie_lines": list(
            enumerate([*map(_to_csv_line, _movies(rng)), *_EDGE_CASE_MOVIE_LINES])
        )[::-1],
        "profile_lines": list(
            enumerate([*profile_lines, profile_lines[3], *_EDGE_CASE_RATING_LINES])
        ),
    }


def _make_ratings(rng):
    rows = [
        (
            user,
            movie,
            rng.choice(_RATING_VALUES),
            rng.randrange(NEW_YEAR_TS - 10**8, NEW_YEAR_TS),
        )
        for user in [-3, MAX_ID, *range(45)]
        for movie in rng.choices(
            _MOVIE_IDS, range(len(_MOVIE_IDS), 0, -1), k=rng.choice([1, 3, 8, 16])
        )
    ]
    identical_users = [
        (100 + n, movie, 4.5, NEW_YEAR_TS - movie)
        for n in range(12)
        for movie in range(11)
    ]
    review_bomb = [(user, 20, 0.5, NEW_YEAR_TS - 50) for user in range(200, 225)]
    chain = [
        (300 + n, 60 + n // 3 + offset, 3.0, n % 3)
        for n in range(18)
        for offset in (0, 1)
    ]
    crawler_rows = [
        (
            CRAWLER_USER_ID,
            movie,
            rng.choice(_RATING_VALUES),
            rng.randrange(NEW_YEAR_TS - 20, NEW_YEAR_TS),
        )
        for movie in [*_MOVIE_IDS[:20], *range(1000, 1130)]
        for _ in range(rng.choice([1, 1, 1, 2, 3]))
    ]
    extreme_timestamps = [-1, 0, -62_135_596_801, 2**50, -(2**50)]
    extreme_ts_rows = [
        (400, movie, 2.0, ts) for movie, ts in enumerate(extreme_timestamps)
    ]
    isolated = [(401, 80, 4.0, 1), (402, 81, 0.0, 1), (402, 82, 3.0, 1)]
    ts_ties = [(user, movie, 1.5, ts) for user, movie, _, ts in rows[::9]]
    edge_cases = [
        *identical_users,
        *review_bomb,
        *chain,
        *crawler_rows,
        *extreme_ts_rows,
        *isolated,
        *ts_ties,
    ]
    return [*rows, *rows[::7], *edge_cases, *_UNUSABLE_RATINGS]


def _movies(rng):
    ids = [
        *_MOVIE_IDS[:25],
        *rng.choices(_MOVIE_IDS, k=8),
        *range(1000, 1010),
        *range(2000, 2090),
    ]
    rows = [
        (movie, rng.choice(_TITLES), "|".join(rng.choices(_GENRES, k=rng.randrange(4))))
        for movie in ids
    ]
    same_genres = [(movie, "Sequel", "Heist") for movie in range(3000, 3060)]
    return [*rows, *rows[:3], *same_genres, (26, "No genres", None)]


def _make_profiles(rng):
    movie_ids = [*_MOVIE_IDS, 60, 80, 1001, 2001, 3000, 3001, 99_999]
    rows = [
        (user, movie, rng.choice(_RATING_VALUES), rng.randrange(3))
        for user, rating_count in [(1, 30), (-8, 12), (9001, 5), (9002, 2)]
        for movie in rng.choices(movie_ids, k=rating_count)
    ]
    edge_cases = [
        (9003, 1, 0.0, 1),
        (9004, 99_999, 4.0, 1),
        (9005, 60, 5.0, 1),
        (9006, 3000, 5.0, 1),
    ]
    return [*rows, *rows[:4], *edge_cases, *_UNUSABLE_RATINGS]


def _make_feed(rng, archive):
    gaps = [0, 1, 900, 1_799, 1_800, 1_801, 3_600, 40_000]
    delays = [-7_200, 0, 60, 60, 60, 86_400, 86_400.000001, 200_000]
    rows = []
    for user in [1, 2, 3, 402, 500, 501, CRAWLER_USER_ID]:
        ts = NEW_YEAR_TS
        for _ in range(25):
            ts += rng.choice(gaps)
            rating = (
                user,
                rng.choice([*_MOVIE_IDS, 81, 5000]),
                rng.choice(_RATING_VALUES),
                ts,
            )
            rows.append((*rating, _arrival_time(ts, rng.choice(delays))))
    replays = [
        (*row, _arrival_time(NEW_YEAR_TS, 0))
        for row in [*archive[:10], *_UNUSABLE_RATINGS]
    ]
    events = [*rows, *rows[::10], *replays]
    rng.shuffle(events)
    return [(feed_id, *row) for feed_id, row in enumerate(events)]


def _arrival_time(ts, delay):
    return datetime.fromtimestamp(ts, timezone.utc) + timedelta(seconds=delay)


def _to_csv_line(fields):
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + t.replace('"', '""') + '"' if {'"', ","} & set(t) else t for t in texts
    )
