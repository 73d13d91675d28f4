"""String normalisation for names, titles, addresses and comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def format_numbered_label(label: str, number: Column) -> Column:
    """Format a label followed by a number, such as ``Cinema 7``."""
    return concat(lit(f"{label} "), number.cast("string"))


def single_line(text: Column) -> Column:
    """Replace each line feed with a comma and a space."""
    return replace(text, lit("\n"), lit(", "))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``half-lit MOON`` becomes ``Half-Lit Moon``.

    ``initcap`` would treat only spaces as word boundaries.
    """

    def capitalise(token: Column) -> Column:
        word = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(f"^[{_CASED_LETTERS}]"), word).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(f"[{_CASED_LETTERS}]++|[^{_CASED_LETTERS}]++"), 0
    )
    return array_join(transform(tokens, capitalise), "")


def split_names(text: Column) -> Column:
    """Split a comma-separated string into trimmed, non-empty names, preserving order."""
    return array_remove(transform(split(text, ","), lambda name: trim(name)), "")


def join_names(names: Column) -> Column:
    """Join an array of names with a comma and a space."""
    return array_join(names, ", ")


def comparable(text: Column) -> Column:
    """Trim and lowercase a string for comparison; return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))
