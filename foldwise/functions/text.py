"""Strict parsing of delimited lines, typed fields and ``{key: number}`` dict literals.

All regex quantifiers are possessive, so matching runs in linear time without growing the stack, even
on very long or malformed lines.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import as_column, finite_or_null, quoted

_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_TYPE_PATTERNS = {"bigint": _INTEGER, "double": _DECIMAL, "boolean": "(?i:true|false)"}
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
# Only word-character keys are captured; other keys are valid but cannot be looked up.
_KEY = r"""'(\w++)'|"(\w++)"|(\w++)|'[^']*+'|"[^"]*+"|[^\s'",:{}]++"""
_PAIR = rf"\s*+(?:{_KEY})\s*+:\s*+({_DECIMAL})\s*+"
_DICT_LITERAL = rf"\s*+\{{(?:{_PAIR}(?:,{_PAIR})*+|\s*+)\}}\s*+"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_yes_no(value: Column | str) -> Column:
    """Map exactly 'yes' to 1, exactly 'no' to 0, and anything else to null."""
    value = as_column(value)
    return F.when(value == "yes", 1).when(value == "no", 0)


def decode(code: Column | str, mapping: Mapping, default=None) -> Column:
    """Look up a code in a small static mapping. Null and unmapped codes return the default."""
    code = as_column(code)
    matches = (F.when(code == key, value) for key, value in mapping.items())
    return F.coalesce(*matches, F.lit(default))


def category_index(column: str, categories: Sequence[str]) -> Column:
    """Return a value's 0-based index in a short category list, or null if absent. Categories are not SQL-escaped."""
    branches = " ".join(
        f"WHEN '{category}' THEN {index}" for index, category in enumerate(categories)
    )
    return F.expr(f"CASE {quoted(column)} {branches} END")


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a string as bigint, double or boolean. Return null if it is malformed or out of range."""
    value = F.when(
        _is_full_match(field, _TYPE_PATTERNS[data_type]), field.try_cast(data_type)
    )
    return finite_or_null(value) if data_type == "double" else value


def strip_carriage_return(line: str) -> Column:
    return F.when(
        F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)
    ).otherwise(F.col(line))


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid.

    Quotes must enclose a whole field, and embedded quotes are escaped by doubling. Most lines have no
    escaped quotes or quoted separators, so they take a fast path with a plain split.
    """
    sep_pattern = re.escape(separator)
    quote = F.lit('"')
    simple, general = (
        rf'(?:"{inner}"|[^"{sep_pattern}]*+)'
        for inner in (f'[^"{sep_pattern}]*+', _QUOTED_CONTENT)
    )

    def all_fields_match(field_pattern: str) -> Column:
        return _is_full_match(
            line, rf"{field_pattern}(?:{sep_pattern}{field_pattern})*+"
        )

    content_pattern = (
        rf'\G"?+((?<="){_QUOTED_CONTENT}|[^"{sep_pattern}]*+)"?+{sep_pattern}'
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(content_pattern)
    )
    return (
        F.when(~line.contains(quote), F.split(line, sep_pattern))
        .when(all_fields_match(simple), F.split(F.replace(line, quote), sep_pattern))
        .when(
            all_fields_match(general),
            F.transform(fields, lambda field: F.replace(field, F.lit('""'), quote)),
        )
    )


def has_open_quote(line: Column) -> Column:
    """Check for an odd number of quotes, which occurs when a quoted field crosses the start or end of the line."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def opens_quoted_field(line: Column, separator: str) -> Column:
    """Check whether a line starts a record with valid quoting and ends inside a quoted field."""
    return split_fields(F.concat(line, F.lit('"')), separator).isNotNull()


def closes_quoted_field(line: Column, separator: str) -> Column:
    """Check whether a line starts inside a quoted field and ends its record with valid quoting."""
    return split_fields(F.concat(F.lit('"'), line), separator).isNotNull()


def is_valid_record(line: Column, data_types: Iterable[str], separator: str) -> Column:
    """Check whether a line has valid quoting and one field per type, each empty or matching its type's format."""
    sep_pattern = re.escape(separator)
    field_patterns = {
        data_type: f'"(?:{pattern})?+"|(?:{pattern})?+'
        for data_type, pattern in _TYPE_PATTERNS.items()
    }
    field_patterns["string"] = f'"{_QUOTED_CONTENT}"|[^"{sep_pattern}]*+'
    return _is_full_match(
        line,
        sep_pattern.join(
            f"(?>{field_patterns[data_type]})" for data_type in data_types
        ),
    )


def normalize_dict_pairs(text: Column | str) -> Column:
    """Rewrite each pair in a dict literal like ``{'a': 0.5, 1: 2}`` as ``<a:0.5>``. Return null if malformed."""
    text = as_column(text)
    return F.when(
        _is_full_match(text, _DICT_LITERAL),
        F.regexp_replace(text, _PAIR, "<$1$2$3:$4>"),
    )


def extract_dict_number(pairs: Column | str, key: str, data_type: str) -> Column:
    """Extract a key's last value from :func:`normalize_dict_pairs` output, or null if absent or not castable."""
    after_key = F.substring_index(pairs, f"<{key}:", -1)
    return F.substring_index(after_key, ">", 1).try_cast(data_type)
