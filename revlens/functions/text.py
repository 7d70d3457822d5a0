"""Text Column builders: Unicode-aware stripping, normalisation and cleaning.

Spark's ``trim`` removes only ASCII spaces and Java's ``\\s`` is ASCII-only, so
white space is spelled out as one explicit class (Unicode white space plus the
ASCII separators that Python's ``str.isspace`` also treats as space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space, as a regex class body valid in Java and RE2.
WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS_CLASS = f"[{WS}]"
# The same characters, one by one.
WS_CHARACTERS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Runs of white space other than one ASCII space.  Printable ASCII is ruled out first, as most characters are.
WS_RUN = f"[[^ -~]&&{WS_CLASS}]{WS_CLASS}*+| {WS_CLASS}++"
# 'http' or 'www' and the run of non-space characters after it, also inside a word.
URL_PATTERN = f"(http|www)[^{WS}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (only the ends are looked at)."""
    return F.btrim(_col(c), F.lit(WS_CHARACTERS))


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of white space into one ASCII space, then strip (after the
    collapse only ASCII spaces are left, so a plain trim suffices)."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def raw_text(title: Column | str, body: Column | str) -> Column:
    """Stripped title, one space, stripped body; stripped again.  Nulls count as ''."""
    t = strip_ws(F.coalesce(_col(title), F.lit("")))
    b = strip_ws(F.coalesce(_col(body), F.lit("")))
    return strip_ws(F.concat(t, F.lit(" "), b))


def _without_urls(c: Column | str) -> Column:
    lower = F.lower(_col(c))
    has_url = lower.contains("http") | lower.contains("www")
    return F.when(has_url, F.regexp_replace(lower, URL_PATTERN, " ")).otherwise(lower)


def normalize_text(c: Column | str) -> Column:
    """Lower case, URLs blanked, white space collapsed: the text that gets embedded."""
    return collapse_ws(_without_urls(c))


def clean_text(c: Column | str) -> Column:
    """As ``normalize_text`` but every character other than a-z and white space
    becomes a space first: the text that phrases are matched against."""
    return clean_from_normalized(normalize_text(c))


def clean_from_normalized(normalized: Column | str) -> Column:
    """``clean_text`` computed from already normalised text in one pass.

    Normalised text holds white space only as single ASCII spaces, so replacing
    every run of characters other than a-z by one space and trimming gives
    exactly the cleaned text."""
    return F.trim(F.regexp_replace(_col(normalized), "[^a-z]++", " "))


def rating_category(rating: Column | str) -> Column:
    """'positive' from 4 stars, 'neutral' at exactly 3, 'negative' otherwise (3.5 included)."""
    r = _col(rating)
    return F.when(r >= 4, "positive").when(r == 3, "neutral").otherwise("negative")
