"""String expressions: trimming, CSV unquoting and text report formatting."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    format_string,
    from_json,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ESCAPES = {char: repr(char)[1:-1] for char in "\\\0" + WHITE_SPACE}


def trimmed(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def unquote_csv_field(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_genres(genres: Column | str) -> Column:
    """Split pipe-delimited genres into untrimmed tokens; return null for a null or empty field."""
    return split(null_if_empty(genres), r"\|")


def remove_non_ascii(text: Column | str) -> Column:
    """Remove all non-ASCII characters."""
    return regexp_replace(text, r"[^\x00-\x7F]", "")


def format_rank_line(rank: Column | str, label: Column | str) -> Column:
    """Format a numbered report line such as `` 7: Some Title``."""
    return format_string("%2d: %s", rank, label)


def python_literal(text: Column) -> Column:
    """Quote text as a Python string literal that round-trips through ``ast.literal_eval``."""
    escapes = from_json(lit(json.dumps(_ESCAPES)), "map<string, string>")
    escaped_chars = transform(
        split(text, ""), lambda char: coalesce(escapes[char], char)
    )
    escaped = array_join(escaped_chars, "")
    double_quoted = format_string('"%s"', escaped)
    single_quoted = format_string("'%s'", replace(escaped, lit("'"), lit("\\'")))
    has_only_single_quotes = text.contains("'") & ~text.contains('"')
    return when(has_only_single_quotes, double_quoted).otherwise(single_quoted)
