"""The genre flags of the movies table and the labels the reports print."""

from __future__ import annotations

# The 19 genre flag columns of the movies table, in file order.
GENRE_FLAGS = [
    "genre_unknown", "genre_action", "genre_adventure", "genre_animation",
    "genre_childrens", "genre_comedy", "genre_crime", "genre_documentary",
    "genre_drama", "genre_fantasy", "genre_film_noir", "genre_horror",
    "genre_musical", "genre_mystery", "genre_romance", "genre_sci_fi",
    "genre_thriller", "genre_war", "genre_western",
]

# The flag that marks a movie with no known genre; the reports leave it out.
UNKNOWN_FLAG = "genre_unknown"


def genre_label(flag: str) -> str:
    """Report label of a flag column: 'genre_sci_fi' -> 'Sci-Fi'."""
    return "-".join(part.capitalize() for part in flag[len("genre_"):].split("_"))


# The 18 reported genres as (flag column, label) pairs.
REPORTED_GENRES = [(f, genre_label(f)) for f in GENRE_FLAGS if f != UNKNOWN_FLAG]
