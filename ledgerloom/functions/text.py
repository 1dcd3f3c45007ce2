"""Column expressions for cell text: stripping, period headers, amounts, URLs.

All of them are built-in Spark expressions, so they run inside the JVM and
take part in whole-stage code generation; array helpers use higher-order
functions rather than Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import AMOUNT

#: The Unicode White_Space characters, which Python's str.strip also removes;
#: Spark's plain trim removes only the space, so cells are trimmed with these.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

#: A period header cell such as 'Mar 24' or 'Dec 16': three letters, the
#: first upper case, a space and two digits.
PERIOD_PATTERN = r"^[A-Z][a-z]{2} [0-9]{2}$"

#: The period-length marker rows carry under the header.
NOISE_MARKER = "12 mths"

#: A plain decimal number once commas are removed.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

#: Prefix of the data-vendor footer that ends every statement table.
FOOTER_PREFIX = "Source :"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces."""
    return F.btrim(c, F.lit(UNICODE_SPACE))


def strip_all(cells: Column) -> Column:
    """Strip every cell of an array."""
    return F.transform(cells, strip)


def compact(cells: Column) -> Column:
    """Stripped cells with every empty one removed, so later cells move left."""
    return F.filter(strip_all(cells), lambda c: c != F.lit(""))


def compact_keep_blanks(cells: Column) -> Column:
    """Stripped cells with only leading and trailing empty cells removed.

    Inner empty cells stay as empty strings, so values keep their periods.
    """
    return drop_outer_blanks(strip_all(cells))


def drop_outer_blanks(stripped: Column) -> Column:
    """Stripped cells without the leading and trailing empty ones.

    Most rows begin and end with text; their cells are taken as they are.
    """
    # 1-based positions of the first and last non-empty cell; 0 when none.
    idx = F.filter(
        F.transform(stripped, lambda c, i: F.when(c != F.lit(""), i + 1)),
        lambda i: i.isNotNull(),
    )
    first = F.coalesce(F.array_min(idx), F.lit(0))
    last = F.coalesce(F.array_max(idx), F.lit(0))
    whole = (F.get(stripped, 0) != F.lit("")) & (F.get(stripped, F.size(stripped) - 1) != F.lit(""))
    return F.when(whole, stripped).when(first == 0, F.array().cast("array<string>")).otherwise(
        F.slice(stripped, first, last - first + 1)
    )


def has_text(cells: Column) -> Column:
    """True when some cell is non-empty after stripping."""
    return F.coalesce(F.exists(cells, lambda c: strip(c) != F.lit("")), F.lit(False))


def has_noise(cells: Column, marker: str = NOISE_MARKER) -> Column:
    """True when some cell contains the period-length marker."""
    return F.coalesce(F.exists(cells, lambda c: c.contains(marker)), F.lit(False))


def is_period_header(cells: Column, pattern: str = PERIOD_PATTERN) -> Column:
    """True when some stripped cell is a period such as 'Mar 24'."""
    return F.coalesce(F.exists(cells, lambda c: strip(c).rlike(pattern)), F.lit(False))


def holds_label(cells: Column, label: Column, prefix: Column) -> Column:
    """True when a stripped cell equals `label`, or starts with it when `prefix`."""
    return F.coalesce(
        F.exists(
            cells,
            lambda c: F.when(prefix, strip(c).startswith(label)).otherwise(strip(c) == label),
        ),
        F.lit(False),
    )


def parse_amount(raw: Column) -> Column:
    """Every comma removed, then a plain decimal number at scale 4, else NULL.

    Handles western and lakh grouping ('1,23,456.78'); '--', 'n.a.',
    '(5.00)', '12%' and empty text give NULL. Rounds half up.
    """
    s = F.replace(raw, F.lit(","), F.lit(""))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(AMOUNT))


def coerce_amount(raw: Column) -> Column:
    """A plain decimal number at scale 4 with commas left in, so they give NULL."""
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast(AMOUNT))


def url_part(url: Column, index: int = 6) -> Column:
    """Element `index` (from 0) of the URL split on '/', without a query string."""
    part = F.get(F.split(url, "/"), index)
    return F.split_part(part, F.lit("?"), F.lit(1))


def unwrap_redirect(href: Column) -> Column:
    """The target of a '/url?q=...' redirect link; other links stay unchanged.

    The q parameter is percent-decoded and the parameters after it dropped.
    """
    q = F.regexp_extract(href, r"[?&]q=([^&#]*)", 1)
    target = F.when(href.rlike(r"[?&]q="), F.try_url_decode(q))
    return F.when(href.startswith("/url?"), target).otherwise(href)
