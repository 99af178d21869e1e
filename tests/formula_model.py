"""A slow, plain-Python model of formula reduction, used only to check the
Spark expressions row by row.  It follows the stated rules directly:
recursive descent over tokens, exact decimals, and string assembly."""

from __future__ import annotations

import math
import re
from decimal import Decimal

TOKEN = re.compile(r"([A-Z][a-z]*)((?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)?)|([(\[{])|([)\]}])((?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)?)")
SPECIAL = {"LiO": "Li2O2", "NaO": "Na2O2", "KO": "K2O2", "HO": "H2O2", "CsO": "Cs2O2", "RbO": "Rb2O2",
           "O": "O2", "N": "N2", "F": "F2", "Cl": "Cl2", "H": "H2"}
LIMIT = Decimal(10) ** 10


def tokenize(text: str):
    i, out = 0, []
    while i < len(text):
        if text[i] in " @":
            i += 1
            continue
        m = TOKEN.match(text, i)
        if not m:
            return None
        out.append(m.groups())
        i = m.end()
    return out or None


def amounts(text, en: dict):
    """Element -> total amount, or None when the formula is invalid."""
    if text is None:
        return None
    toks = tokenize(text)
    if toks is None:
        return None
    pos = 0

    def group():
        nonlocal pos
        acc = {}
        while pos < len(toks):
            sym, amt, opening, closing, mult = toks[pos]
            if closing:
                return acc
            pos += 1
            if sym:
                if sym not in en:
                    raise ValueError(sym)
                acc[sym] = acc.get(sym, Decimal(0)) + (Decimal(amt) if amt else Decimal(1))
            else:
                inner = group()
                if pos >= len(toks) or not toks[pos][3]:
                    raise ValueError("unbalanced")
                m = Decimal(toks[pos][4]) if toks[pos][4] else Decimal(1)
                pos += 1
                for k, v in inner.items():
                    acc[k] = acc.get(k, Decimal(0)) + v * m
        return acc

    try:
        total = group()
    except ValueError:
        return None
    if pos != len(toks):
        return None
    if any(abs(v) >= LIMIT for v in total.values()):
        return None
    return {k: v for k, v in total.items() if v != 0}


def fmt(v: Decimal) -> str:
    s = format(v.quantize(Decimal("0.00000001")), "f").rstrip("0").rstrip(".")
    return s


def reduce(text, en: dict):
    amt = amounts(text, en)
    if not amt:
        return None
    order = sorted(amt, key=lambda s: (en[s] is None, en[s] if en[s] is not None else 0, s))
    if any(v != v.to_integral_value() for v in amt.values()):
        return "".join(s + fmt(amt[s]) for s in order)
    ints = {s: int(amt[s]) for s in order}
    g = 0
    for v in ints.values():
        g = math.gcd(g, v)
    red = {s: v // g for s, v in ints.items()}

    def show(s, n):
        return s + ("" if n == 1 else str(n))

    out = "".join(show(s, red[s]) for s in order)
    if len(order) >= 3:
        a, b = order[-2], order[-1]
        if en[a] is not None and en[b] is not None and en[b] - en[a] < Decimal("1.65"):
            pg = math.gcd(red[a], red[b])
            if pg > 1:
                out = ("".join(show(s, red[s]) for s in order[:-2])
                       + "(" + show(a, red[a] // pg) + show(b, red[b] // pg) + ")" + str(pg))
    return SPECIAL.get(out, out)
