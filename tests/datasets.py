"""Builders for small test datasets. All ids, titles and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MAX_ID = 2**63 - 1
NEW_YEAR_2000 = 946_684_800
SECONDS_PER_DAY = 86_400
FEED_START = datetime(2009, 7, 1, tzinfo=UTC)

EDGE_CASE_TITLES = [
    None,
    "",
    "1995",
    "1995)",
    "Spaced (1995) ",
    "Unsure (199?)",
    "Wide (１９９５)",
    "Signed (+995)",
    "Early (0042)",
    'The "Quoted", Part: Two (1999)',
    "Reel (2001\N{FILM FRAMES}",
    "Long " * 500 + "(1980)",
]
GENRES = [
    "Drama",
    "Comedy",
    "Thriller",
    "Romance",
    "Comedy|Drama",
    "Drama|Comedy",
    "Romance|Thriller",
    "Drama|Drama",
    " Sport |Drama ||",
    "Docudrama",
    "Dark Comedy",
    "drama",
    "",
    None,
]
EDGE_CASE_RATINGS = [None, float("nan"), float("inf"), -1.0, 0.0, 99.0, 3.25]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    NEW_YEAR_2000 - 1,
    NEW_YEAR_2000,
    2**31 - 1,
    -(2**31),
]

EDGE_CASE_RATING_LINES = [
    "\N{BYTE ORDER MARK}1::2::3::4",
    "",
    "   ",
    "user_id::movie_id::rating::ts",
    " 7 :: +8 :: 4.5 :: -9 ",
    "007::8::.5::0",
    "7::8::5.::0",
    "7::8::4",
    "7::8::4::9::web",
    "7:::8::4::9",
    '"7"::8::4::9',
    "7::8.7::4::9",
    "7\t::8::4::9",
    f"{MAX_ID}::{-MAX_ID - 1}::4::2147483647",
    f"{MAX_ID + 1}::8::4::9",
    "7::8::4::2147483648",
    "7::8::4::9\N{LINE SEPARATOR}",
    "7::8::4::",
    *[
        f"7::8::{rating}::9"
        for rating in (
            "",
            ".",
            "NaN",
            "Inf",
            "4d",
            "4e0",
            "3,5",
            "1.2.3",
            "４",
            "5.5",
            "-1",
        )
    ],
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "movie_id::title::genres",
    "::No Id (1990)::Drama",
    " 2 ::Padded (1991)::Drama",
    "3::Short",
    "4",
    "5::::Comedy",
    "6:::Colon (1992)::Drama",
    "7::Inner::Title (1993)::Drama",
    '900::"Quoted" Tale: Part 2, The (1999)::Drama|Comedy',
    "901::First (1994)::Drama",
    "901::Corrected (1995)::",
]


def make_edge_case_tables():
    """Build all seven tables with nulls, duplicates, ties, extreme ids and timestamps, and one skewed user."""
    rng = random.Random(7)
    movie_ids = [*range(1, 91), MAX_ID, -5]
    titles = EDGE_CASE_TITLES + [
        f"Tale {i} ({1990 + i % 4})" for i in range(len(movie_ids))
    ]
    movies = [
        (movie_id, title, rng.choice(GENRES))
        for movie_id, title in zip(movie_ids, titles)
    ]
    movies.append((800, "Unrated (1901)", "Drama"))

    def generate_ratings(n, unseen_ids=()):
        rows = [
            (
                rng.choice([*range(1, 40), MAX_ID, -3, *unseen_ids]),
                rng.choice([*movie_ids, *[1] * 30, 700, 701, *unseen_ids]),
                (
                    rng.choice(EDGE_CASE_RATINGS)
                    if rng.random() < 0.1
                    else rng.randint(1, 10) / 2
                ),
                (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.1
                    else NEW_YEAR_2000 + rng.randrange(1000) * SECONDS_PER_DAY
                ),
            )
            for _ in range(n)
        ]
        return rows + rng.choices(rows, k=n // 10)

    history = generate_ratings(900) + [
        (50, movie_id, 4.0, NEW_YEAR_2000) for movie_id in movie_ids[3:]
    ]
    history += [
        (60, 702, 3.0, None),
        (60, 702, 2.0, None),
        (61, 702, 5.0, 0),
        (61, 703, 1.0, 0),
        (62, 704, None, 0),
    ]
    unseen_year_rows = [(1, 1, 4.0, 500_000_000)]

    # The last events reuse the user, movie and timestamp of historical rows to create ties.
    feed = []
    new_ratings = generate_ratings(250, [800, 801])
    for event_id, (user_id, movie_id, rating, ts) in enumerate(
        new_ratings + history[:40]
    ):
        received_at = FEED_START + timedelta(
            seconds=rng.randrange(56 * SECONDS_PER_DAY),
            milliseconds=rng.choice([0, 999]),
        )
        delay = rng.choice(
            [
                0,
                0,
                60,
                -1,
                7 * SECONDS_PER_DAY,
                7 * SECONDS_PER_DAY + 1,
                -400 * SECONDS_PER_DAY,
                None,
            ]
        )
        if delay is not None and event_id < len(new_ratings):
            ts = int(received_at.timestamp()) - delay
        feed.append((event_id, user_id, movie_id, rating, ts, received_at))

    rating_lines = EDGE_CASE_RATING_LINES + [
        "::".join(map(str, row)) for row in generate_ratings(400)
    ]
    movie_lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in movies[:70]
    ] + EDGE_CASE_MOVIE_LINES
    numbered_movie_lines = [(3 * i, line) for i, line in enumerate(movie_lines)]
    return {
        "ratings": history,
        "movies": movies,
        "probe_ratings": generate_ratings(200, [800, 801]) + unseen_year_rows,
        "exam_ratings": generate_ratings(200, [800, 801])
        + unseen_year_rows
        + [(801, 801, 3.0, 0)],
        "rating_feed": feed + rng.choices(feed, k=40),
        "rating_lines": list(enumerate(rating_lines)),
        "movie_lines": rng.sample(numbered_movie_lines, len(movie_lines)),
    }


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` (empty if missing from ``tables``) and return the path as a string."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, name)
        )
    return str(data_dir)
