"""Column functions shared by the operators.

All of them build native Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five regions of the country, in the order reports list them.
REGIONS = ("Sudeste", "Sul", "Nordeste", "Centro-Oeste", "Norte")

# Selection weight of a product by its lifecycle label.
LIFECYCLE_WEIGHTS = {"Viral": 5.0, "Stable": 1.0, "Obsolete": 0.1}

# Selection weight of a customer by RFM segment; other segments weigh 1.
SEGMENT_WEIGHTS = {"VIP": 15.0, "Leal": 5.0}

# Demand multiplier of each market event type; other types and no event are 1.
EVENT_FACTORS = {"viral": 2.0, "marketing": 1.8, "site_down": 0.3, "logistics_crisis": 0.5}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c="status") -> Column:
    """Status trimmed and case-folded, the form every status rule compares."""
    return F.lower(F.trim(col(c)))


def is_status(c, statuses=("Completed",)) -> Column:
    keys = [s.strip().lower() for s in statuses]
    return status_key(c).isin(keys)


def valid_line(quantity="quantity", unit_price="unit_price") -> Column:
    """A sales line counts when it sells something at a non-negative price."""
    return (col(quantity) > 0) & (col(unit_price) >= 0)


def line_revenue(unit_price="unit_price", quantity="quantity") -> Column:
    """Gross line revenue, exact in decimal; the stored discount is not applied."""
    return col(unit_price) * col(quantity)


def line_profit(unit_price="unit_price", unit_cost="unit_cost", quantity="quantity") -> Column:
    return (col(unit_price) - col(unit_cost)) * col(quantity)


def month_of(d) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(d), "month")


def month_index(a, b) -> Column:
    """Whole calendar months from month ``a`` to month ``b``."""
    a, b = col(a), col(b)
    return ((F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))).cast("int")


def week_ending(d) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds the date."""
    return F.date_add(col(d), 6 - F.weekday(col(d)))


def day_key(d) -> Column:
    """``YYYY-MM-DD`` key of a date."""
    return F.date_format(col(d), "yyyy-MM-dd")


def day_label(d) -> Column:
    """``DD/MM/YYYY`` display form of a date."""
    return F.date_format(col(d), "dd/MM/yyyy")


def safe_ratio(a, b, default=None) -> Column:
    """a / b as a double; ``default`` when b is zero or null."""
    a, b = col(a).cast("double"), col(b).cast("double")
    out = F.when(b != 0, a / b)
    return out if default is None else F.coalesce(out, F.lit(default))


def thousands(c) -> Column:
    """Whole number with comma thousands separators, e.g. ``1,001``."""
    return F.format_number(col(c), 0)


def money_label(c, dp: int = 2) -> Column:
    """``R$ 1,234.50``: a money value rounded half to even, with separators."""
    return F.concat(F.lit("R$ "), F.format_number(F.bround(col(c), dp), dp))


def percent_label(c) -> Column:
    """A ratio as a whole percent, halves to even: 0.125 gives ``12%``."""
    return F.concat(F.bround(col(c) * 100, 0).cast("long").cast("string"), F.lit("%"))


def short_label(c, width: int = 20) -> Column:
    """First ``width`` characters followed by three dots."""
    return F.concat(F.substring(col(c), 1, width), F.lit("..."))


def cost_from_price(price, ratio=0.6) -> Column:
    """Cost as a share of price, rounded to cents with halves away from zero."""
    r = F.lit(Decimal(str(ratio)))
    return F.round(col(price) * r, 2).cast("decimal(10,2)")


def lookup(key, mapping: dict, default=None) -> Column:
    """Exact-match lookup of ``key`` in a small literal map."""
    if not mapping:
        return F.lit(default)
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    out = F.try_element_at(m, col(key))
    return out if default is None else F.coalesce(out, F.lit(default))


def lookup_weight(key, mapping: dict, default: float = 1.0) -> Column:
    return lookup(key, {k: float(v) for k, v in mapping.items()}, float(default)).cast("double")


def uniform(seed, tag: str, *keys) -> Column:
    """A uniform draw in (0, 1) fixed by (seed, tag, keys).

    It is a hash of its inputs, so reruns, retries and any partitioning give
    the same value for the same row.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def uniform_between(lo: float, hi: float, seed, tag: str, *keys) -> Column:
    return F.lit(lo) + (F.lit(hi) - F.lit(lo)) * uniform(seed, tag, *keys)
