"""Number conversion with classified failures.

A number is text that, once trimmed, is an optional sign, digits with an
optional fraction (or a fraction alone) and an optional exponent.  Integers
truncate toward zero; decimals round half away from zero.  Every conversion
reports one of four statuses so loaders can tell a missing value from
garbage and from an overflow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType


class NumberStatus:
    MISSING = "missing"
    NOT_NUMBER = "not_number"
    OUT_OF_RANGE = "out_of_range"
    OK = "ok"


NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What separates words in Unicode, line ends included.
WHITE_SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Wide exact decimal used before the final cast; anything wider overflows every target.
_WIDE = DecimalType(38, 18)


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(WHITE_SPACE))


def _plain(t: Column) -> Column:
    """A number in exponent notation written out, so that no digit is lost before it is cut or rounded once."""
    fraction = F.regexp_extract(t, r"\.([0-9]*)", 1)
    written = F.concat(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), fraction)
    digits = F.ltrim(written, F.lit("0"))
    power = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1)
    power = F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), -(1 << 30)).otherwise(1 << 30))
    # Where the point stands in the digits; beyond these places every target overflows, or nothing is left.
    point = F.greatest(F.lit(-40), F.least(F.lit(60), F.length(digits) - F.length(fraction) + power.cast("long"))).cast("int")
    zeros = F.concat(F.lit("0" * 40), digits, F.lit("0" * 60))
    return F.concat(F.regexp_extract(t, "^-?", 0), F.substring(zeros, F.lit(1), point + 40), F.lit("."), F.substring(zeros, point + 41, F.lit(1 << 30)))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, where the value is computed once however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _digits(t: Column) -> Column:
    """A number's text without exponent and with 18 decimal places at most, else null.

    Further digits are cut: rounding them here would round twice.
    """
    plain = F.when(t.rlike("[eE]"), _plain(t)).otherwise(t)
    return F.when(t.rlike(NUMBER_PATTERN), F.regexp_replace(plain, r"(\.[0-9]{18})[0-9]+$", "$1"))


def _convert(c: Column, exact: str, kind: DataType, target: Callable[[Column], Column]) -> tuple[Column, Column]:
    """``(value, status)`` of a text, where ``target`` turns a wide decimal into the value, or null if it doesn't fit.

    Text that looks like ``exact`` is a ``kind`` as it stands, so a cast will do.
    That goes for most of a feed; the other way takes many times as long.
    """
    def judged(t: Column, digits: Column, value: Column) -> Column:
        status = (
            F.when(t.isNull() | (t == F.lit("")), F.lit(NumberStatus.MISSING))
            .when(digits.isNull(), F.lit(NumberStatus.NOT_NUMBER))
            .when(value.isNull(), F.lit(NumberStatus.OUT_OF_RANGE))
            .otherwise(F.lit(NumberStatus.OK))
        )
        return F.struct(value.alias("value"), status.alias("status"))

    number = let(_trimmed(c), lambda t: let(_digits(t), lambda d: let(target(d.try_cast(_WIDE)), lambda v: judged(t, d, v))))
    simple = c.rlike(exact)
    return F.when(simple, c.try_cast(kind)).otherwise(number["value"]), F.when(simple, F.lit(NumberStatus.OK)).otherwise(number["status"])


def to_int(c: Column) -> tuple[Column, Column]:
    """``(value, status)``: the number truncated toward zero as a 32-bit int."""
    # A cast alone goes through a double, which may round up.
    return _convert(c, r"^-?[0-9]{1,9}\z", IntegerType(), lambda wide: let(wide, lambda w: (w - w % 1).try_cast("int")))


def to_decimal(c: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """``(value, status)``: the number rounded half away from zero to ``scale`` places."""
    kind = DecimalType(precision, scale)
    exact = rf"^-?(?=[0-9])[0-9]{{0,{precision - scale}}}(\.[0-9]{{0,{scale}}})?\z"
    return _convert(c, exact, kind, lambda wide: F.round(wide, scale).try_cast(kind))


def round_half_away(total: Column, count: Column, scale: int, out: DecimalType) -> Column:
    """Exact ``total / count`` rounded once, half away from zero, to ``scale`` places.

    ``total`` is a decimal with two places.  The quotient is computed on
    integer cents, so it never rounds twice the way ``round(avg(x), 2)`` does.
    """
    factor = 10 ** (scale - 2)
    cents = (total * F.lit(100)).cast(DecimalType(38, 0))
    scaled = F.abs(cents) * F.lit(factor).cast(DecimalType(38, 0))
    n = count.cast(DecimalType(38, 0))
    num = scaled * 2 + n
    den = n * 2
    # Floor division kept exact: subtract the remainder so the quotient is whole.
    q = ((num - num % den) / den).cast(DecimalType(38, 0))
    signed = F.when(cents < 0, -q).otherwise(q)
    res = (signed / F.lit(10 ** scale).cast(DecimalType(38, 0))).cast(out)
    return F.when(count > 0, res)


def money(c: Column) -> Column:
    """Round an exact decimal aggregate to cents, half away from zero."""
    return F.round(c, 2).cast(DecimalType(20, 2))
