"""Tokenize and search text, and normalize player names and team codes."""

import unicodedata
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    upper,
)

_NAME_PUNCTUATION = r"(?U)[.\-'’\s]"
_NAME_SUFFIX = r"(?iU)[\s,](?:jr|sr|ii|iii|iv|v)\.?\s*\z"

# Maps lowercase Latin letters to their unaccented forms. Covers letters with a Unicode decomposition or a stroke.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
} | {"ø": "o", "đ": "d", "ł": "l"}


def nth_token(text: Column | str, n: int) -> Column:
    """Split on Unicode whitespace and return the ``n``-th token (1-based), or null if there are too few tokens."""
    if n < 1:
        raise ValueError(f"words are counted from 1, got {n}")
    return get(regexp_extract_all(text, lit(r"(?U)\S+"), 0), n - 1)


def normalize_name(name: Column | str) -> Column:
    """Remove periods from the name, since sources use them inconsistently (``D.J.`` vs. ``DJ``)."""
    return replace(name, lit("."), lit(""))


def normalize_team(team: Column | str) -> Column:
    """Uppercase the team code to match the roster."""
    return upper(team)


def name_key(name: Column | str) -> Column:
    """Lowercase the name and remove periods, hyphens, apostrophes and whitespace."""
    return regexp_replace(lower(name), _NAME_PUNCTUATION, "")


def loose_name_key(name: Column | str) -> Column:
    """Build a :func:`name_key` that also ignores accents and suffixes such as ``Jr.`` or ``III``."""
    key = name_key(regexp_replace(name, _NAME_SUFFIX, ""))
    unaccented = translate(
        key, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(unaccented, r"\p{M}", "")


def matches_words(text: str, columns: Sequence[str]) -> Column:
    """Check whether every word of ``text`` occurs in one of the columns as a case-insensitive literal substring."""
    # Words contain no spaces, so a match cannot span the separator between two columns.
    searchable_text = lower(concat_ws(" ", *columns))
    return reduce(
        and_,
        (searchable_text.contains(lower(lit(word))) for word in text.split()),
        lit(True),
    )
