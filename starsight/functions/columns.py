"""Column expressions shared by the reports.

All are built-in Spark expressions, so they run inside whole-stage code generation. The ones
here are those whose exact semantics need care: period labels, completed months, exact
percentages rounded half away from zero, and the label rules of the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- periods and labels ---------------------------------------------------------------------

def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(d), "month")


def year_start(d: Column | str) -> Column:
    return F.trunc(col(d), "year")


def iso_date_label(d: Column | str) -> Column:
    """A date as text, for example ``2020-03-01``."""
    return F.date_format(col(d), "yyyy-MM-dd")


def month_name_label(d: Column | str) -> Column:
    """Four-digit year, a hyphen and the English short month name, for example ``2020-Mar``."""
    return F.date_format(col(d), "yyyy-MMM")


def year_label(d: Column | str) -> Column:
    """The four-digit year as text."""
    return F.date_format(col(d), "yyyy")


def whole_months(first: Column | str, last: Column | str) -> Column:
    """Completed calendar months from ``first`` to ``last``.

    12 x year difference + month difference, less one when the last date's day of month is
    below the first's, so 2019-01-31 to 2020-02-29 is 12. NULL if either date is NULL.
    """
    a, b = col(first), col(last)
    months = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
    return (months - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)).cast("bigint")


def whole_years(first: Column | str, last: Column | str) -> Column:
    """Completed years from ``first`` to ``last`` (an age in years)."""
    return F.floor(whole_months(first, last) / 12).cast("int")


# -- exact decimal arithmetic ---------------------------------------------------------------

def exact_quotient(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` rounded to 2 places, halves away from zero, as decimal(38,2).

    Both sides are whole numbers. The hundredths come from one whole-number division of
    (200 x part + whole) by 2 x whole, so no quotient is ever cut before it is rounded. Division by
    zero raises under ANSI mode.
    """
    p, w = (col(x).cast("decimal(30,0)") for x in (part, whole))
    doubled = F.abs(p) * F.lit(200).cast("decimal(3,0)") + F.abs(w)
    hundredths = F.call_function("div", doubled, F.abs(w) * F.lit(2).cast("decimal(1,0)"))
    sign = F.when((p < 0) == (w < 0), 1).otherwise(-1).cast("decimal(1,0)")
    return (sign * hundredths.cast("decimal(19,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(
        "decimal(38,2)")


def exact_percent(part: Column | str, whole: Column | str) -> Column:
    """``part x 100 / whole`` as :func:`exact_quotient`; a zero total is an error in the reports."""
    return exact_quotient(col(part).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"), whole)


def exact_percent_or_null(part: Column | str, whole: Column | str) -> Column:
    """As :func:`exact_percent`, but NULL instead of an error when ``whole`` is 0."""
    w = col(whole)
    return F.when(w != 0, exact_percent(part, w))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` as a decimal with 14 places (enough to round to cents exactly)."""
    return col(total).cast("decimal(20,0)") / col(count).cast("decimal(13,0)")


#: Parts into which :func:`fine_quotient` divides one.
FINE = 10 ** 18


def fine_quotient(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` in units of 10^-18, cut away from zero; NULL when ``whole`` is 0.

    Sums of such quotients still round like the exact sum: one that lies on a half stays on it or
    just beyond, and only a sum within the few units cut from it could be taken for a half.
    """
    p, w = col(part).cast("decimal(19,0)"), col(whole).cast("decimal(19,0)")
    fine = F.lit(FINE).cast("decimal(19,0)")
    rest = F.call_function("div", F.abs(p) % w * fine + w - 1, w)
    units = (F.call_function("div", F.abs(p), w).cast("decimal(18,0)") * fine
             + rest.cast("decimal(19,0)")).cast("decimal(37,0)")
    return F.when(w > 0, F.when(p < 0, -units).otherwise(units))


def percent_label(x: Column | str) -> Column:
    """A two-place number followed by ``%``; a NULL number gives the text ``%``."""
    return F.concat_ws("", col(x).cast("decimal(38,2)").cast("string"), F.lit("%"))


# -- label rules ----------------------------------------------------------------------------

def sign_label(x: Column | str, positive: str, negative: str, otherwise: str) -> Column:
    """Label by sign; NULL and zero fall through to ``otherwise``."""
    c = col(x)
    return F.when(c > 0, positive).when(c < 0, negative).otherwise(otherwise)


DEFAULT_COST_EDGES = (100, 500, 1000)


def cost_band(cost: Column | str, edges: Sequence[int] = DEFAULT_COST_EDGES) -> Column:
    """Cost band: below the first edge, then closed ranges between edges, then above the last.

    The first matching rule wins, so a cost equal to an inner edge falls in the lower range
    (500 is ``100-500``), and a NULL cost matches no rule and lands in the top band.
    """
    c = col(cost)
    lo = edges[0]
    expr = F.when(c < lo, f"Below {lo}")
    for a, b in zip(edges, edges[1:]):
        expr = expr.when(c.between(a, b), f"{a}-{b}")
    return expr.otherwise(f"Above {edges[-1]}")


def customer_segment(lifespan: Column | str, spending: Column | str,
                     months: int = 12, spend: int = 5000) -> Column:
    """VIP: lifespan over ``months`` and spending over ``spend``; Regular Customer: lifespan at
    least ``months`` and spending at most ``spend``; otherwise New (NULL comparisons too)."""
    m, s = col(lifespan), col(spending)
    return (
        F.when((m > months) & (s > spend), "VIP")
        .when((m >= months) & (s <= spend), "Regular Customer")
        .otherwise("New")
    )


# Age bands of customers at the time of an order: lower bounds in years and their labels.
AGE_BANDS = ((0, "under 25"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-64"),
             (65, "65+"))


def age_band(birthdate: Column | str, on: Column | str) -> Column:
    """Age band from completed years between birthdate and ``on``; ``unknown`` when the
    birthdate is missing or after ``on``."""
    b, d = col(birthdate), col(on)
    age = whole_years(b, d)
    expr = F.when(b.isNull() | d.isNull() | (b > d), "unknown")
    for (low, label), nxt in zip(AGE_BANDS, AGE_BANDS[1:] + ((None, None),)):
        upper = nxt[0]
        expr = expr.when(age < upper, label) if upper is not None else expr.otherwise(label)
    return expr


def normalized_country(country: Column | str) -> Column:
    """Country with surrounding blanks removed and in lower case."""
    return F.lower(F.trim(col(country)))
