"""Name cleaning and matching on Unicode text.

Spark's ``trim`` removes only spaces and ``(?i)`` does not fold Cyrillic, so the helpers
here use Unicode-aware Java regexes: ``(?U)\\s`` covers tabs and no-break spaces and
``(?iU)`` folds case for every script.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa import settings


# What (?U)\s matches. Trimming these characters is much faster than a regex, which counts where every line is trimmed.
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def quote_regex(text: str) -> str:
    """A Java regex literal matching ``text`` exactly."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.btrim(col, F.lit(WHITESPACE))


def collapse_ws(col: Column) -> Column:
    """Turn every run of whitespace (tabs and no-break spaces included) into one space."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def markers_pattern(markers: Iterable[str] = settings.VARIANT_MARKERS) -> str:
    alternatives = "|".join(quote_regex(m) for m in markers)
    return r"(?iU)\s*(?:" + alternatives + ")"


def remove_markers(col: Column, markers: Iterable[str] = settings.VARIANT_MARKERS) -> Column:
    """Drop every variant marker, with the whitespace before it, ignoring case."""
    return F.regexp_replace(col, markers_pattern(markers), "")


def lookup_weekly(col: Column, markers: Iterable[str] = settings.VARIANT_MARKERS) -> Column:
    """Weekly lookup name: collapse whitespace, remove markers, trim."""
    return strip_ws(remove_markers(collapse_ws(col), markers))


def lookup_monthly(col: Column, markers: Iterable[str] = settings.VARIANT_MARKERS) -> Column:
    """Monthly lookup name: remove markers and trim; inner spacing is kept."""
    return strip_ws(remove_markers(col, markers))


def any_of_pattern(words: Iterable[str]) -> str:
    """A Java regex matching any of ``words`` as plain substrings (case-sensitive)."""
    return "|".join(quote_regex(w) for w in words)


def contains_any(col: Column, words: Iterable[str]) -> Column:
    """True when ``col`` contains any of ``words`` (plain substrings); one regex, one expression."""
    words = list(words)
    if not words:
        return F.lit(False)
    return col.rlike(any_of_pattern(words))


def contains_ignore_case(col: Column, word: str) -> Column:
    """Substring test that ignores case in any script."""
    return col.rlike("(?iU)" + quote_regex(word))


def excluded_weekly(
    col: Column,
    phrases: Iterable[str] = settings.WRITE_OFF_PHRASES,
    free_options: Iterable[str] = settings.FREE_OPTIONS,
) -> Column:
    """Write-off or free option as the weekly report sees it (phrase anywhere). Null stays false."""
    norm = strip_ws(F.lower(collapse_ws(col)))
    hit = contains_any(norm, phrases) | norm.isin(list(free_options))
    return F.coalesce(hit, F.lit(False))


def excluded_monthly(
    col: Column,
    phrases: Iterable[str] = settings.WRITE_OFF_PHRASES,
    free_options: Iterable[str] = settings.FREE_OPTIONS,
) -> Column:
    """Write-off or free option as the monthly report sees it (phrase as a prefix). Null stays false."""
    norm = strip_ws(F.lower(col))
    starts = None
    for p in phrases:
        term = norm.startswith(p)
        starts = term if starts is None else (starts | term)
    hit = (starts if starts is not None else F.lit(False)) | norm.isin(list(free_options))
    return F.coalesce(hit, F.lit(False))


def keyword_rule(col: Column, rules=settings.KEYWORD_RULES) -> Column:
    """1-based index of the first rule whose words occur in the lower-cased name; len(rules)+1 if none."""
    low = F.lower(col)
    idx = None
    for i, (_, _, words) in enumerate(rules, start=1):
        cond = contains_any(low, words)
        idx = F.when(cond, i) if idx is None else idx.when(cond, i)
    return idx.otherwise(len(rules) + 1)


def keyword_category(col: Column, rules=settings.KEYWORD_RULES, fallback=settings.FALLBACK_CATEGORY):
    """(category, subcategory) columns from ordered substring rules on the lower-cased name."""
    rule = keyword_rule(col, rules)
    cats = F.array(*[F.lit(c) for c, _, _ in rules], F.lit(fallback[0]))
    subs = F.array(*[F.lit(s) for _, s, _ in rules], F.lit(fallback[1]))
    return F.element_at(cats, rule), F.element_at(subs, rule)


def substrings(col: Column) -> Column:
    """Array of every non-empty substring of ``col`` (for substring joins on short labels)."""
    n = F.length(col)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))),
                lambda k: F.substring(col, i, k),
            ),
        )
    )
