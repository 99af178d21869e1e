"""Expressions for id tokens in search bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first element whose local name is idnums, with or without a namespace
# prefix, self-closing or not; group 1 is its text up to the next tag.
IDNUMS_PATTERN = r"<(?:[A-Za-z_][\w.\-]*:)?idnums(?:\s[^>]*?)?(?:/>|>([^<]*))"
ASCII_DIGITS = r"^[0-9]+\z"
#: Stands for ``<`` in character data, where it opens no element.
_PLAIN_LESS = "\ue000"


def _without_cdata(body: Column) -> Column:
    """The body with its CDATA sections as plain text."""
    def section(part: Column, i: Column) -> Column:
        end = F.instr(part, F.lit("]]>"))
        text = F.when(end > 0, F.substr(part, F.lit(1), end - 1)).otherwise(part)
        after = F.when(end > 0, F.substr(part, end + 3)).otherwise("")
        return F.when(i == 0, part).otherwise(F.concat(F.replace(text, F.lit("<"), F.lit(_PLAIN_LESS)), after))

    parts = F.transform(F.split(body, r"<!\[CDATA\[", -1), section)
    return F.when(body.contains("<![CDATA["), F.array_join(parts, "")).otherwise(body)


def idnums_tokens(body: Column) -> Column:
    """The whitespace-separated tokens of the first ``idnums`` element
    (Unicode spaces included); empty when there is none."""
    body = F.regexp_replace(body, r"(?s)<!--.*?-->", "")
    body = _without_cdata(body)
    text = F.regexp_replace(F.regexp_extract(body, IDNUMS_PATTERN, 1), r"&#(?:32|9|10|13|x20|x9|xA|xD);", " ")
    text = F.replace(text, F.lit(_PLAIN_LESS), F.lit("<"))
    return F.filter(F.split(text, r"(?U)\s+"), lambda t: t != "")


def is_ascii_digits(token: Column) -> Column:
    return token.rlike(ASCII_DIGITS)
