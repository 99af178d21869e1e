"""Find personal data: exact formats first, then look-alikes that boosted trees accept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.boosting import fit_score
from cifharvest.llm.common import free_names, staged

KINDS = ("email", "ip", "card", "phone")
#: The exact formats.  A match starts where no earlier one could (\G: right
#: after the last match), and repeats are possessive, so long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap tests that a text can hold a match at all.
HINTS = {"email": "@", "phone": "+"}
#: Looser forms with the number of their kind.  They find what the exact
#: formats lose, such as a phone number right before other digits.
PROPOSALS = {
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{13,19}(?![0-9])",
}
CONTEXT = r"(?i)(phone|call|tel|mobile|fax|contact|card|visa)\W*$"
PRECISION = 0.95
_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)"
_SPANS = "array<struct<kind:int,start:bigint,end:bigint,value:string,before:string>>"


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches from left to right with their places in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(_SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["value"].alias("value"), F.right(pair["gap"], F.lit(20)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add)["spans"]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _exact(span: Column) -> Column:
    """Whether a match of an exact format also has the right numbers."""
    value, size = span["value"], F.length(_digits(span["value"]))
    return (F.when(span["kind"] == KINDS.index("ip"), value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z"))
            .when(span["kind"] == KINDS.index("card"), F.when(size.between(16, 19), _passes_luhn(value)).otherwise(False))
            .when(span["kind"] == KINDS.index("phone"), size.between(8, 15)).otherwise(True))


def _form(span: Column) -> dict[str, Column]:
    """A proposal's format and context, as numbers."""
    value = span["value"]
    return {
        "kind": span["kind"], "digits": F.length(_digits(value)), "size": F.length(value),
        "brackets": F.length(value) - F.length(F.translate(value, "()", "")),
        "dots": F.length(value) - F.length(F.translate(value, ".", "")),
        "luhn": _passes_luhn(value).cast("int"), "introduced": span["before"].rlike(CONTEXT).cast("int"),
        "after_letter": span["before"].rlike("[A-Za-z0-9_]$").cast("int"),
    }


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _place(span: Column) -> Column:
    return F.struct(span["kind"].cast("int").alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _threshold(rows: DataFrame, score: str) -> float | None:
    """The lowest score from which the proposals of ``rows`` are right often enough."""
    rows = rows.select(F.expr(score).alias("score"), "label")
    steps = [i / 20 for i in range(10, 20)]
    right = rows.agg(*(F.avg(F.when(F.col("score") >= t, F.col("label"))) for t in steps)).first()
    return next((t for t, share in zip(steps, right) if share is not None and share >= PRECISION), None)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``found``: arrays of (kind, start, end), by kind and start.

    ``base`` holds the e-mail and IP addresses, card and phone numbers in their
    exact formats; kinds are numbers in the order of ``KINDS``.  ``found`` adds
    what the exact formats miss: looser patterns propose spans that may overlap
    exact ones, and boosted trees learn from whether they do which forms and
    contexts are personal data.  Half of the proposals set the score from which
    95 % are right; those above it that no exact span overlaps are added.

    Null texts count as empty and have none; repeated rows are treated alike;
    an empty table gives an empty result.  Columns named ``base`` or ``found``
    are replaced, all others kept.
    """
    exact_spans, loose_spans, forms = free_names(docs, "exact", "loose", "forms")
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(_SPANS)
    has_digits = whole.rlike(r"[0-9][\x20().-]*[0-9]")
    hints = {"email": whole.contains("@"), "phone": whole.contains("+")}
    exact = [F.when(hints.get(k, has_digits), find_spans(whole, k, PATTERNS[k])).otherwise(none) for k in KINDS]
    loose = F.concat(*(find_spans(whole, k, p) for k, p in PROPOSALS.items()))
    rows = docs.withColumn(exact_spans, F.filter(F.concat(*exact), _exact)).withColumn(
        loose_spans, F.when(has_digits, loose).otherwise(none)).withColumn(
        forms, F.transform(loose_spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.exists(exact_spans, lambda e: _overlap(s, e)).alias("known"),
            F.exists(exact_spans, lambda e: _overlap(s, e) & (s["kind"] == e["kind"])).cast("int").alias("label"),
            *(c.cast("double").alias(n) for n, c in _form(s).items()))))
    proposals = staged(rows.select(F.explode(forms).alias("f")).withColumn("label", F.col("f.label")), "proposals")
    even = F.xxhash64("f") % 2 == 0
    names = [n for n in proposals.schema["f"].dataType.names if n not in ("start", "end", "known", "label")]
    score = fit_score(proposals.filter(even), {n: F.col(f"f.{n}") for n in names}, "label", "f")
    least = score and _threshold(proposals.filter(~even), score)
    rows = rows.withColumn("base", F.array_sort(F.transform(exact_spans, _place)))
    added = F.expr(f"filter({forms}, f -> not f.known and {score} >= {least})") if least else F.slice(forms, 1, 0)
    rows = rows.withColumn("found", F.array_sort(F.concat("base", F.transform(added, _place))))
    return rows.drop(exact_spans, loose_spans, forms)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
