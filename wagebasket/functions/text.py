"""Text normalization, name matching and SQL quoting."""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal, escaping quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_text(text: str) -> str:
    """Apply NFD normalization, strip combining marks and convert to lowercase."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).lower()


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build the ``F.translate`` arguments that map cased letters to their normalized forms."""
    letters = (
        char for char in map(chr, range(0x10000)) if char.islower() or char.istitle()
    )
    normalized = {letter: normalize_text(letter) for letter in letters}
    replacements = {
        old: new for old, new in normalized.items() if new != old and len(new) == 1
    }
    return "".join(replacements), "".join(replacements.values())


def normalize_column(column: str) -> Column:
    """Lowercase a string column and strip accents, whether precomposed or combining."""
    return regexp_replace(translate(column, *_build_translation_table()), r"\p{M}", "")


def starts_with(column: str, prefixes: Iterable[str], loose: bool = False) -> Column:
    """Return whether a string starts with any of the literal prefixes (no wildcards).

    Exact matching is pushed down to Parquet. ``loose`` matching ignores case and accents.
    """
    text = normalize_column(column) if loose else col(column)
    matches = (
        text.startswith(normalize_text(prefix) if loose else prefix)
        for prefix in prefixes
    )
    return reduce(operator.or_, matches, lit(False))


def prefix_label(
    column: str, prefixes: Mapping[str, str], loose: bool = False
) -> Column:
    """Return the label of the first matching prefix, or null if none matches."""
    return coalesce(
        *(
            when(starts_with(column, [prefix], loose), label)
            for label, prefix in prefixes.items()
        )
    )


def spelling(column: str) -> Column:
    """Normalize a name, collapsing each run of whitespace and punctuation into a single space."""
    return trim(regexp_replace(normalize_column(column), r"[^\p{L}\p{N}]+", " "))


def typo_keys(column: str) -> Column:
    """Return fuzzy-match blocking keys: hashes of a string and its single-character deletions.

    Two strings share a key if they differ by one inserted, deleted, substituted or moved character.
    Digits are never deleted, because a different number indicates a different product.
    """
    quoted_column = quoted(column)
    # UTF-32 is fixed-width, so substrings can be sliced by offset without scanning from the start.
    encoded = f"array(encode({quoted_column}, 'UTF-32'))"
    deletion_variant = "concat(substr(whole, 1, 4 * i), substr(whole, 4 * i + 5))"
    key = f"xxhash64(if(letter BETWEEN '0' AND '9', whole, {deletion_variant}))"
    keys = f"array_append(transform(split({quoted_column}, ''), (letter, i) -> {key}), xxhash64(whole))"
    return expr(f"array_distinct(flatten(transform({encoded}, whole -> {keys})))")
