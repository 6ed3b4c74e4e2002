"""Column expressions shared by the staging, mart, report and quality code.

Every function returns a built-in Spark expression, so it stays inside whole-stage
codegen and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and conversion figures are summed at this exact scale, then reported as DOUBLE:
# twelve decimals, with room for 26 digits before the point.
# Exact sums do not depend on partitioning or on the order rows arrive in.
EXACT = DecimalType(38, 12)

# Cells that an order export writes for a missing value, matched exactly and case-sensitively.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Normalized UTM source to channel; anything not listed maps to "other".
CHANNEL_ALIASES = {
    "meta": ("facebook", "fb", "instagram", "ig", "meta"),
    "google": ("google", "adwords", "youtube"),
    "email": ("email", "klaviyo", "newsletter"),
    "organic": ("", "organic", "direct"),
}
CHANNELS = ("meta", "google", "email", "organic", "other")
PAID_CHANNELS = ("meta", "google")

# The Unicode space separators (general category Zs): space, no-break space, ogham space
# mark, en quad through hair space, narrow no-break space, medium mathematical space and
# ideographic space. Tabs are not space separators and are kept.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def grain_key(*parts: Column | str) -> Column:
    """Parts joined with '|'; NULL when any part is NULL, so a not-null test still sees it."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def exact(c: Column | str) -> Column:
    """A money or conversion figure at the exact summing scale."""
    return _col(c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Sum of a money or conversion figure, exact, as DECIMAL. Cast to DOUBLE at output."""
    return F.sum(exact(c))


def null_token_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The cell, or NULL when it is exactly one of the export's null tokens."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def normalize_utm(c: Column | str) -> Column:
    """Trim Unicode space separators at both ends, then lower-case. NULL stays NULL.

    A character-set trim, not a regular expression, so it stays cheap per row.
    """
    return F.lower(F.btrim(_col(c), F.lit(SPACE_SEPARATORS)))


def utm_channel(normalized: Column | str, aliases: dict[str, tuple[str, ...]] = CHANNEL_ALIASES) -> Column:
    """Channel of a normalized UTM source by exact match; NULL is organic; never NULL.

    One lookup in a literal map; pass a column reference so the source is read once.
    """
    n = _col(normalized)
    pairs = [F.lit(x) for channel, names in aliases.items() for name in names for x in (name, channel)]
    return F.when(n.isNull(), F.lit("organic")).otherwise(
        F.coalesce(F.element_at(F.create_map(*pairs), n), F.lit("other"))
    )


def strict_date(c: Column | str, what: str) -> Column:
    """ISO text (YYYY-MM-DD) as a DATE; a non-NULL value that is not one fails the job.

    Uses the cast parser, which is far cheaper than a pattern-based parse. The date, written
    as text again, must equal the input, so abbreviated forms such as 2026-1-5 are refused.
    """
    c = _col(c)
    parsed = F.when(c.try_cast("date").cast("string") == c, c.try_cast("date"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not an ISO date: "), c)),
    ).otherwise(parsed)


def strict_double(c: Column | str, what: str) -> Column:
    """Decimal text as a DOUBLE; a non-NULL value that is not a number fails the job.

    Only digits, signs, a point and an exponent are a number, so 12.5d is none.
    """
    c = _col(c)
    parsed = F.when(F.translate(F.trim(c), "0123456789+-.eE", "") == "", c.try_cast("double"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), c)),
    ).otherwise(parsed)


def required(c: Column | str, what: str) -> Column:
    """The value, failing the job when it is NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"missing required field {what}"))).otherwise(c)


def with_required(value: Column | str, needs: Column | str, what: str) -> Column:
    """The value, failing the job when needs is NULL, even where needs itself is not read."""
    return F.when(_col(needs).isNull(), F.raise_error(F.lit(f"missing required field {what}"))).otherwise(_col(value))


def metric(text: Column | str, dtype: str) -> Column:
    """A metric sent as text, parsed to the given type; 0 when absent."""
    return F.coalesce(_col(text).cast(dtype), F.lit(0).cast(dtype))


def action_value(actions: Column | str, action_type: str | Column = "purchase") -> Column:
    """Value of the first entry of the given type in an action list, as DOUBLE.

    0.0 when the list is NULL or empty, nothing matches, or the first match has no value.
    A second match is ignored, never added.
    """
    t = action_type if isinstance(action_type, Column) else F.lit(action_type)
    first = F.get(F.filter(_col(actions), lambda a: a["action_type"] == t), 0)
    return F.coalesce(first["value"].cast("double"), F.lit(0.0))


def month_age(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months between two dates: 12 x year difference + month difference."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(c), "month")
