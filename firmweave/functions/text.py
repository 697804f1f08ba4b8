"""Shared parsing helpers for Unicode whitespace, delimited lists, character trigrams and strict JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

# Characters with the Unicode White_Space property, for btrim. Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Java's \s and \w match only ASCII; these patterns cover all scripts.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
NON_WORD = r"[^\p{L}\p{N}_]"
WORD = r"[\p{L}\p{N}]+"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_KEY = "_end_of_text"
# Captures everything up to the next JSON number outside a string literal, then the number itself.
_NEXT_JSON_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_REFORMATTED_NUMBER = r'\A(?:-?[0-9]+\.[0-9E-]+|0|"-?Infinity")\z'


def split_list_items(
    text: Column, separators: str, min_length: int, max_items: int
) -> Column:
    """Split delimited text and return the first ``max_items`` trimmed items of at least ``min_length`` characters.

    Null input gives an empty array. A single regex splits, trims and checks the length, which unlike ``transform``
    and ``filter`` supports whole-stage codegen.
    """
    boundary_char = f"[^{separators}{SPACE}]"
    inner_char = f"[^{separators}]"
    item_pattern = (
        f"(?={boundary_char}){inner_char}{{{min_length - 1},}}{boundary_char}"
    )
    return F.slice(
        regexp_extract_all(coalesce(text, lit("")), lit(item_pattern), 0), 1, max_items
    )


def pad_words(text: Column) -> Column:
    """Lowercase the text's words and pad each with two leading spaces and at least one trailing space.

    The result contains every trigram of the text, so ``contains`` can test for one without extracting them all.
    """
    words = regexp_extract_all(lower(text), lit(WORD), 0)
    return concat(lit("  "), array_join(words, "  "), lit(" "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, after padding each word with two leading spaces and one trailing."""
    # The lookahead allows overlapping matches and excludes trigrams that span two words.
    return array_distinct(
        regexp_extract_all(pad_words(text), lit("(?=(  [^ ]|.[^ ].))."), 1)
    )


def parse_json_object(text: Column, fields: dict[str, str]) -> Column:
    """Parse the given fields into a struct. Return null unless the text is exactly one complete JSON object.

    Use it as a top-level column. It is a single-row generator, which keeps Spark from inlining the parse into every
    filter on its result.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}"
        for name, data_type in (fields | {_END_KEY: "bigint"}).items()
    )
    # from_json ignores trailing content after the first value. Parsing an appended sentinel proves there is none.
    # The sentinel holds the text's hash, so the input can't spoof it.
    with_sentinel = concat(
        lit("["),
        text,
        lit(f',{{"{_END_KEY}":'),
        xxhash64(text).cast("string"),
        lit("}]"),
    )
    parsed = from_json(with_sentinel, f"array<struct<{fields_ddl}>>", _STRICT_JSON)

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1)[_END_KEY] == xxhash64(text)),
            get(values, 0),
        )

    return explode(transform(array(parsed), unwrap_if_valid))


def json_field_text(text: Column, parsed: Column, key: str) -> Column:
    """Return a JSON field that was parsed as a string, preserving the original formatting of numbers.

    Spark would turn 12345678.9 into 1.23456789E7. If a value looks reformatted, the text is parsed again with all its
    numbers quoted, so the parser still distinguishes the field from a nested one of the same name.
    """
    quoted = regexp_replace(text, _NEXT_JSON_NUMBER, '$1"$2"')
    raw_value = from_json(quoted, f"`{key}` string")[key]
    return when(parsed[key].rlike(_REFORMATTED_NUMBER), raw_value).otherwise(
        parsed[key]
    )
