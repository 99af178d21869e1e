"""Reading single values from structure files in the CIF 1.1 syntax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEYWORD = r"(?:_\S|(?i:data_|loop_|save_|global_|stop_))"
# A text field, a comment, a quoted value (a quote inside a word does not end
# it), or a bare word.
_WORD = r"""(?:^;(?s:.*?)(?:\n;|\z)|#[^\n]*+|'(?:[^'\n]|'(?=\S))*+'(?=\s|\z)|"(?:[^"\n]|"(?=\S))*+"(?=\s|\z)|\S++)"""
_LOOP = rf"(?i:loop_)(?=\s)(?:(?:\s++(?:#[^\n]*+)?+)++_\S++)++(?:\s++(?!{_KEYWORD}){_WORD})*+"
# One token: a whole loop, names and values, or a word.
TOKEN = rf"(?md){_LOOP}|{_WORD}"
_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?:\([0-9]+\))?\s*$"


def tokens_of(text: Column) -> Column:
    """All tokens of a file but its comments."""
    return F.filter(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: ~t.startswith("#"))


def first_block(tokens: Column) -> Column:
    """The tokens up to the second data block."""
    return F.aggregate(
        F.transform(tokens, lambda t, i: F.when((i > 0) & t.rlike("^(?i:data_)"), i)),
        F.size(tokens), lambda end, i: F.least(end, i), lambda end: F.slice(tokens, 1, end))


def token_after(tokens: Column, names: Column, name: str) -> Column:
    """The token that follows ``name``, if any.  ``names`` are the tokens in lower case."""
    return F.get(tokens, F.nullif(F.array_position(names, name.lower()), F.lit(0)).cast("int"))


def value_of(value: Column) -> Column:
    """A value without its quotes; null if missing, unknown (``?``) or not applicable (``.``)."""
    quoted = value.rlike(r"""^(?s:'.*'|".*")$""") & (F.length(value) > 1)
    return (F.when(value.isin("?", ".") | value.rlike(f"^{_KEYWORD}"), None)
            .when(quoted, F.substring(value, F.lit(2), F.length(value) - 2))
            .when(value.rlike(r"^;(?s:.*)\n;$"), F.regexp_replace(value, r"^;\s*|\s*\n;$", ""))
            .otherwise(value))


def number_of(value: Column) -> Column:
    """A number without its standard uncertainty; null if the value is none."""
    return F.nullif(F.regexp_extract(value, _NUMBER, 1), F.lit("")).try_cast("double")


def whole_number_of(value: Column) -> Column:
    number = number_of(value)
    return F.when(number == F.floor(number), number).try_cast("int")
