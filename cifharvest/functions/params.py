"""Powder-pattern request parameters: defaults and JSON overrides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default parameters of a powder-pattern image request, as sent on the wire.
IMAGE_DEFAULTS = {
    "width": "300", "height": "300", "radiation": "XRAY", "dispersion": "false",
    "lambda_val": "1.5418", "xmin": "0.1", "xmax": "60", "xstep": "0.1",
    "uparam": "0.05", "vparam": "-0.06", "wparam": "0.07", "plot": "THETA2",
    "color": "false", "intonly": "false", "indices": "false", "zzzparam": "0.55",
    "standardized": "true",
}
# An XY export takes the same parameters plus the zero shift.
XY_DEFAULTS = {**IMAGE_DEFAULTS, "xzero": "0.0"}

DEFAULTS = {"image": IMAGE_DEFAULTS, "xy": XY_DEFAULTS}
ENDPOINTS = {"image": "/pp/image/", "xy": "/pp/xyexport/"}


def literal_map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(d.items()) for x in kv])


def overrides(json_text: Column) -> Column:
    """``map<string,string>`` of a JSON object's members; an empty map for
    malformed JSON or JSON that is not an object.

    A repeated key keeps its last value, and null members are dropped.  Strings
    and integers keep their text; other numbers are their shortest decimal.
    """
    # A parser stops after the first value.  Text after it cannot complete a
    # list and an object alike, so one of these two fails.
    strict = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    listed = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<map<string,string>>", strict)
    nested = F.from_json(F.concat(F.lit('{"v":'), json_text, F.lit("}")), "struct<v:map<string,string>>", strict)["v"]
    whole = json_text.rlike(r"^\s*\{") & (F.size(listed) == 1) & nested.isNotNull()
    members = F.map_entries(nested)
    last = F.filter(members, lambda m, i: ~F.exists(F.slice(members, i + 2, F.size(members)), lambda n: n["key"] == m["key"]))
    given = F.filter(last, lambda m: m["value"].isNotNull())
    shown = F.transform(given, lambda m: F.struct(m["key"], _plain_number(m["key"], m["value"], json_text)))
    return F.when(whole, F.map_from_entries(shown)).otherwise(F.create_map().cast("map<string,string>"))


def _plain_number(key: Column, value: Column, json_text: Column) -> Column:
    """A number that the parser wrote with an exponent as a plain decimal; quoted text stays."""
    tight = F.regexp_replace(json_text, r'"\s*:\s*"', '":"')
    quoted = tight.contains(F.concat(F.lit('"'), key, F.lit('":"'), value, F.lit('"')))
    exponent = value.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$") & ~quoted
    return F.when(exponent, _shifted(value)).otherwise(value)


def _shifted(value: Column) -> Column:
    """``-1.25E-3`` as ``-0.00125``: the point is moved in the text, so no size or precision is too much."""
    sign, whole, part, power = (F.regexp_extract(value, r"^(-?)([0-9])\.([0-9]+?)0*E(-?[0-9]+)$", i) for i in range(1, 5))
    digits = F.concat(whole, F.when(part == "0", "").otherwise(part))
    point = power.cast("int") + 1
    size = F.length(digits)
    return F.concat(sign, F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                    .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size), F.lit(".0")))
                    .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))))


def merged(defaults: Column, given: Column) -> Column:
    """Defaults overlaid with the known keys of ``given``, sorted by key."""
    known = F.map_filter(given, lambda k, v: F.map_contains_key(defaults, k))
    m = F.map_zip_with(defaults, known, lambda k, d, o: F.coalesce(o, d))
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def unknown_keys(defaults: Column, given: Column) -> Column:
    return F.array_sort(F.filter(F.map_keys(given), lambda k: ~F.map_contains_key(defaults, k)))


def wire_params(params: Column) -> Column:
    """Parameters as sent: ``lambda_val`` is named ``lambda``."""
    return F.map_from_entries(F.array_sort(F.map_entries(F.transform_keys(
        params, lambda k, v: F.when(k == "lambda_val", F.lit("lambda")).otherwise(k)))))
