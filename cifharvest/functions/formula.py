"""Reduced chemical formulas as native Spark expressions.

A structured formula such as ``Ca3 (P O4)2`` or ``K4 [Fe (C N)6]`` is reduced
to its canonical form (``Ca3(PO4)2``, ``K4Fe(CN)6``) without leaving the JVM:

1. The text must be a sequence of tokens separated by spaces or ``@``: an
   element symbol with an optional decimal amount, an opening bracket, or a
   closing bracket with an optional multiplier.  ``[]`` and ``{}`` act as ``()``.
2. The tokens are folded right to left with a stack of multipliers, so every
   element amount is multiplied by all enclosing group multipliers.
3. Amounts are summed per element, zero totals dropped, and the elements are
   ordered by electronegativity (unknown values last), then by symbol.
4. Fractional totals are printed as they are, every amount included.  Whole
   totals are divided by their GCD, the two most electronegative elements are
   written as a bracketed group when they share a factor, and a few
   whole-result special cases are applied.

Anything that breaks these rules (unknown symbol, leftover characters,
unbalanced brackets, amounts that overflow) yields null.  The element table is
passed in as a ``map<symbol, electronegativity>`` column, normally a scalar
subquery over the bounded element table (see :func:`electronegativity_map`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,8)"
_AMOUNT = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
TOKEN_PATTERN = rf"[A-Z][a-z]*{_AMOUNT}?|[(\[{{]|[)\]}}]{_AMOUNT}?"
# Possessive repeats keep the match iterative, so a very long text cannot
# exhaust the stack.
FORMULA_PATTERN = rf"^[ @]*+(?:(?:{TOKEN_PATTERN})[ @]*+)++\z"

# Largest difference in electronegativity for which the last two elements are
# written as one bracketed group (the polyanion rule).
POLYANION_MAX_DIFFERENCE = 1.65

# Whole-result special cases: peroxides and the diatomic elements.
SPECIAL_FORMULAS = {
    "LiO": "Li2O2", "NaO": "Na2O2", "KO": "K2O2", "HO": "H2O2", "CsO": "Cs2O2",
    "RbO": "Rb2O2", "O": "O2", "N": "N2", "F": "F2", "Cl": "Cl2", "H": "H2",
}


def electronegativity_map(elements: DataFrame) -> Column:
    """A scalar column ``map<symbol, electronegativity>`` of the element table.

    Evaluated once as a scalar subquery over the fixed element table.
    """
    m = F.map_from_entries(F.collect_list(F.struct("symbol", "electronegativity")))
    return elements.agg(m.alias("en")).scalar()


def evaluate_once(df: DataFrame, name: str) -> DataFrame:
    """Pass column ``name`` through a one-row generator.

    Catalyst pushes a filter on a derived column below the projection that
    derives it, substituting the full expression; for the staged formula
    projections that copies every intermediate step into the filter.  A
    generator's output is a boundary filters cannot cross, so the formula is
    evaluated exactly once per row whatever is filtered on it later.
    """
    tmp = f"__{name}_value"
    kept = [F.col(c) for c in df.columns if c != name]
    return (df.withColumnRenamed(name, tmp)
            .select(*kept, F.explode_outer(F.array(F.col(tmp))).alias(name)))


def _dec(c: Column) -> Column:
    return c.try_cast(AMOUNT_TYPE)


def _gcd(a: Column, b: Column) -> Column:
    """GCD of two non-negative bigint columns by a bounded Euclid fold.

    By Lame's theorem Euclid needs at most five steps per decimal digit of
    the smaller number, so the fold runs only that many steps (plus one for a
    zero argument) instead of a fixed worst case.
    """
    start = F.struct(a.alias("a"), b.alias("b"))
    steps = F.lit(5) * F.length(F.least(a, b).cast("string")) + F.lit(2)
    step = F.aggregate(
        F.array_repeat(F.lit(0), steps), start,
        lambda s, _: F.when(s["b"] == 0, s).otherwise(
            F.struct(s["b"].alias("a"), (s["a"] % s["b"]).alias("b"))))
    return step["a"]


def _fmt_amount(x: Column) -> Column:
    """Decimal amount as text: up to 8 decimals, trailing zeros removed."""
    return F.regexp_replace(F.regexp_replace(x.cast("string"), "0+$", ""), r"\.$", "")


# The token pattern with one group per part: symbol, its amount, an opening
# bracket, a closing bracket, and the closing bracket's multiplier.
_TOKEN_GROUPS = rf"([A-Z][a-z]*)({_AMOUNT}?)|([(\[{{])|([)\]}}])({_AMOUNT}?)"


def tokens(formula: Column) -> Column:
    """``array<struct<kind, sym, amt>>`` of a valid formula, null otherwise.

    ``kind`` is ``E`` (element), ``O`` (open) or ``C`` (close with multiplier).
    Each capture group is extracted for all tokens at once and the arrays are
    zipped, so no per-token regular expression runs inside a lambda.
    """
    def group(i: int) -> Column:
        return F.regexp_extract_all(formula, F.lit(_TOKEN_GROUPS), i)

    zipped = F.arrays_zip(group(1).alias("sym"), group(2).alias("e_amt"), group(3).alias("open"),
                          group(5).alias("c_amt"))

    def one(t):
        kind = F.when(t["sym"] != "", "E").when(t["open"] != "", "O").otherwise("C")
        text = F.when(t["sym"] != "", t["e_amt"]).otherwise(t["c_amt"])
        amt = F.when(text == "", F.lit(1).cast(AMOUNT_TYPE)).otherwise(_dec(text))
        return F.struct(kind.alias("kind"), t["sym"].alias("sym"), amt.alias("amt"))

    return F.when(formula.rlike(FORMULA_PATTERN), F.transform(zipped, one))


def with_element_amounts(df: DataFrame, formula: str, en_map: str, out: str = "amounts") -> DataFrame:
    """Add ``out``: ``array<struct<sym, amt>>``, the total amount per element
    with zero totals dropped, in first-appearance order of the symbols.

    Null when the formula does not parse, its brackets do not pair, a symbol
    is not a key of the ``en_map`` column, or an amount overflows
    ``decimal(18,8)``.  Intermediate steps are separate projections so that
    Catalyst evaluates each once per row instead of inlining copies.
    """
    en = F.col(en_map)
    one = F.lit(1).cast(AMOUNT_TYPE)
    zero_items = F.array().cast(f"array<struct<sym:string,amt:{AMOUNT_TYPE}>>")
    start = F.struct(F.array(one).alias("stack"), zero_items.alias("items"), F.lit(True).alias("ok"))

    def fold(s, t):
        stack, items, ok = s["stack"], s["items"], s["ok"]
        scaled = _dec(F.element_at(stack, -1) * t["amt"])
        pushed = F.concat(stack, F.array(scaled))
        popped = F.when(F.size(stack) > 1, F.slice(stack, 1, F.size(stack) - 1)).otherwise(stack)
        item = F.struct(t["sym"].alias("sym"), scaled.alias("amt"))
        return (F.when(t["kind"] == "C", F.struct(pushed.alias("stack"), items.alias("items"), ok.alias("ok")))
                .when(t["kind"] == "O", F.struct(popped.alias("stack"), items.alias("items"),
                                                 (ok & (F.size(stack) > 1)).alias("ok")))
                .otherwise(F.struct(stack.alias("stack"), F.concat(items, F.array(item)).alias("items"),
                                    ok.alias("ok"))))

    fold_col, items_col = f"__{out}_fold", f"__{out}_items"
    df = df.withColumn(fold_col, F.aggregate(F.reverse(tokens(F.col(formula))), start, fold))
    folded = F.col(fold_col)
    ok = (folded.isNotNull() & folded["ok"] & (F.size(folded["stack"]) == 1)
          & F.forall(folded["stack"], lambda x: x.isNotNull()))
    df = df.withColumn(items_col, F.when(ok, F.reverse(folded["items"])))
    items = F.col(items_col)
    known = F.forall(items, lambda x: x["amt"].isNotNull() & F.map_contains_key(en, x["sym"]))
    symbols = F.array_distinct(F.transform(items, lambda x: x["sym"]))
    totals = F.transform(symbols, lambda s: F.struct(
        s.alias("sym"),
        F.aggregate(F.filter(items, lambda x: x["sym"] == s), F.lit(0).cast(AMOUNT_TYPE),
                    lambda acc, x: _dec(acc + x["amt"])).alias("amt")))
    df = df.withColumn(out, F.when(known, totals))
    totals_col = F.col(out)
    df = df.withColumn(out, F.when(F.forall(totals_col, lambda x: x["amt"].isNotNull()),
                                   F.filter(totals_col, lambda x: x["amt"] != 0)))
    return evaluate_once(df.drop(fold_col, items_col), out)


def with_reduced_formula(df: DataFrame, amounts: str, en_map: str, out: str = "reduced_formula",
                         drop_map: bool = False) -> DataFrame:
    """Add ``out``: the canonical reduced formula from an amounts column made
    by :func:`with_element_amounts` (null where that column is null or empty).
    With ``drop_map`` the ``en_map`` column is dropped as soon as it is used."""
    en = F.col(en_map)
    ord_col, red_col, pg_col = f"__{out}_ord", f"__{out}_red", f"__{out}_pg"
    df = df.withColumn(ord_col, F.array_sort(F.transform(F.col(amounts), lambda x: F.struct(
        F.try_element_at(en, x["sym"]).isNull().alias("no_en"),
        F.try_element_at(en, x["sym"]).alias("en"),
        x["sym"].alias("sym"), x["amt"].alias("amt")))))
    # The element map is not needed past the ordering; dropping it here keeps
    # it from being copied through every later projection.
    if drop_map:
        df = df.drop(en_map)
    ordered = F.col(ord_col)
    fractional = F.exists(ordered, lambda x: x["amt"] != F.floor(x["amt"]))
    as_fraction = F.array_join(F.transform(ordered, lambda x: F.concat(x["sym"], _fmt_amount(x["amt"]))), "")

    g_col = f"__{out}_g"
    df = df.withColumn(g_col, F.when(~fractional, F.aggregate(
        ordered, F.lit(0).cast("bigint"), lambda acc, x: _gcd(acc, x["amt"].cast("bigint")))))
    g = F.col(g_col)
    df = df.withColumn(red_col, F.transform(ordered, lambda x: F.struct(
        x["en"].alias("en"), x["sym"].alias("sym"), (x["amt"].cast("bigint") / g).cast("bigint").alias("n"))))
    reduced = F.col(red_col)
    df = df.withColumn(pg_col, _gcd(F.try_element_at(reduced, F.lit(-2))["n"], F.try_element_at(reduced, F.lit(-1))["n"]))
    pair_gcd = F.col(pg_col)

    def show(sym: Column, n: Column) -> Column:
        return F.concat(sym, F.when(n == 1, F.lit("")).otherwise(n.cast("bigint").cast("string")))

    size = F.size(reduced)
    a, b = F.try_element_at(reduced, F.lit(-2)), F.try_element_at(reduced, F.lit(-1))
    polyanion = (size >= 3) & ((b["en"] - a["en"]) < POLYANION_MAX_DIFFERENCE) & (pair_gcd > 1)
    head = F.array_join(F.transform(F.slice(reduced, 1, F.greatest(size - 2, F.lit(1))),
                                    lambda x: show(x["sym"], x["n"])), "")
    group = F.concat(F.lit("("), show(a["sym"], a["n"] / pair_gcd), show(b["sym"], b["n"] / pair_gcd),
                     F.lit(")"), pair_gcd.cast("string"))
    plain = F.array_join(F.transform(reduced, lambda x: show(x["sym"], x["n"])), "")
    as_whole = F.when(polyanion, F.concat(head, group)).otherwise(plain)
    specials = F.create_map(*[F.lit(v) for kv in SPECIAL_FORMULAS.items() for v in kv])
    as_whole = F.coalesce(F.try_element_at(specials, as_whole), as_whole)
    df = df.withColumn(out, F.when(F.size(F.col(amounts)) > 0,
                                   F.when(fractional, as_fraction).otherwise(as_whole)))
    return evaluate_once(df.drop(ord_col, red_col, pg_col, g_col), out)


def with_composition(df: DataFrame, amounts: str, out: str = "composition") -> DataFrame:
    """Add ``out``: the amounts in order of their symbols, without their common
    divisor if all are whole."""
    items, divisor = F.col(amounts), f"__{out}_divisor"
    whole = F.forall(items, lambda x: x["amt"] == F.floor(x["amt"]))
    df = df.withColumn(divisor, F.when(whole, F.aggregate(
        items, F.lit(0).cast("bigint"), lambda acc, x: _gcd(acc, x["amt"].cast("bigint")))).otherwise(1))
    return df.withColumn(out, F.array_sort(F.transform(items, lambda x: F.struct(
        x["sym"].alias("sym"), _dec(x["amt"] / F.col(divisor)).alias("amt"))))).drop(divisor)


def with_reduced_from_text(df: DataFrame, formula: str, en_map: str, out: str = "reduced_formula") -> DataFrame:
    """Add ``out``: reduced formula straight from a formula text column."""
    tmp = f"__{out}_amounts"
    return with_reduced_formula(with_element_amounts(df, formula, en_map, tmp), tmp, en_map, out,
                                drop_map=True).drop(tmp)


def brackets_balanced(formula: Column) -> Column:
    """True when the brackets pair up, with ``[]`` and ``{}`` acting as ``()``."""
    only = F.regexp_replace(formula, r"[^()\[\]{}]", "")
    chars = F.split(only, "")
    depth = F.aggregate(chars, F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok")),
                        lambda s, c: F.struct(
                            (s["d"] + F.when(c.isin("(", "[", "{"), 1).when(c.isin(")", "]", "}"), -1)
                             .otherwise(0)).alias("d"),
                            (s["ok"] & ((s["d"] + F.when(c.isin(")", "]", "}"), -1).otherwise(0)) >= 0))
                            .alias("ok")))
    return depth["ok"] & (depth["d"] == 0)


def reject_reason(formula: Column, en_map: Column) -> Column:
    """Why a formula does not reduce: the first of missing, empty, unbalanced,
    unknown_symbol or bad_token (to be used where the reduction is null)."""
    symbols = F.regexp_extract_all(formula, F.lit("([A-Z][a-z]*)"), 1)
    unknown = F.exists(symbols, lambda s: ~F.map_contains_key(en_map, s))
    return (F.when(formula.isNull(), "missing")
            .when(F.trim(formula) == "", "empty")
            .when(~brackets_balanced(formula), "unbalanced")
            .when(unknown, "unknown_symbol")
            .otherwise("bad_token"))
