"""Shared helpers for the DuckDB SQL reference implementations of the jobs.

The SQL favors readability over scalability and shares only the two value lists with the Spark code.
"""

from firmweave.sources.schemas import INDUSTRIES, SIZES

INDUSTRY_LIST = str(list(INDUSTRIES))
SIZE_LIST = str(list(SIZES))
RUN_TIME = "TIMESTAMP '2025-07-01 00:00:00'"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def query(*parts: str) -> str:
    """Build a query from CTEs followed by the final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB's built-in maps characters one-to-one and ignores context."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))"


def split_and_trim(text: str, separator: str, min_length: int, max_items: int) -> str:
    """Return SQL that splits a string and keeps the first ``max_items`` trimmed items of at least ``min_length``."""
    trimmed = f"list_transform(regexp_split_to_array({text}, '{separator}'), lambda piece: {trim('piece')})"
    return f"list_filter({trimmed}, lambda piece: length(piece) >= {min_length})[1:{max_items}]"


def score(a: str, b: str) -> str:
    """Return SQL for the similarity score of two strings, filling a longest common subsequence DP table row by row."""
    cells = f"list_transform(above, lambda cell, i: if(i > 1 AND {a}[i - 1] = {b}[j[1]], above[i - 1] + 1, cell))"
    row = f"list_transform([{cells}], lambda cells: list_transform(cells, lambda cell, k: list_max(cells[1:k])))[1]"
    positions = f"list_transform(range(1, length({b}) + 1), lambda place: [place])"
    initial_row = f"list_transform(range(length({a}) + 1), lambda place: 0 * place)"
    lcs_length = f"list_reduce({positions}, lambda above, j: {row}, {initial_row})[-1]"
    return f"round_even(200 * {lcs_length} / (length({a}) + length({b})), 0)"


def words(text: str) -> str:
    """Return SQL that tokenizes a string into lowercase alphanumeric words."""
    return rf"regexp_extract_all({lower(text)}, '[\p{{L}}\p{{N}}]+')"


def trigrams(text: str) -> str:
    """Return SQL for the distinct trigrams of a string's padded words."""
    word_trigrams = "list_transform(range(1, length(word) + 2), lambda i: substr('  ' || word || ' ', i, 3))"
    return f"list_distinct(flatten(list_transform({words(text)}, lambda word: {word_trigrams})))"


def json_or_null(text: str) -> str:
    """Return SQL that yields the string if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"
