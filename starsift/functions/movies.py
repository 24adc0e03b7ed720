"""Attributes derived from a movie's title and genres columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    split,
    substring,
    transform,
    trim,
    when,
)

from starsift.functions.expressions import ColumnOrName, as_column

# The four most common genres, in priority order. A movie with several is labelled with the first match.
COMMON_GENRES = ("Drama", "Romance", "Thriller", "Comedy")


def release_year(title: ColumnOrName = "title") -> Column:
    """Extract the year from a title such as ``Name (1995)``.

    Uses the four characters before the last one, and returns null unless all are ASCII digits. There are therefore at
    most 10,000 distinct release years, plus null.
    """
    digits = substring(title, -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))


def primary_genre(
    genres: ColumnOrName = "genres", priority: tuple[str, ...] = COMMON_GENRES
) -> Column:
    """Return the first name in ``priority`` that is a case-sensitive substring of ``genres``, or null if none is."""
    genres = as_column(genres)
    return coalesce(*[when(genres.contains(name), name) for name in priority])


def single_genre(
    genres: ColumnOrName = "genres", names: tuple[str, ...] = COMMON_GENRES
) -> Column:
    """Return ``genres`` if it exactly matches one of ``names``, otherwise null."""
    genres = as_column(genres)
    return when(genres.isin(*names), genres)


def genre_names(genres: ColumnOrName = "genres") -> Column:
    """Split pipe-delimited ``genres`` into an array of distinct, trimmed, non-empty names."""
    names = transform(split(genres, r"\|"), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))
