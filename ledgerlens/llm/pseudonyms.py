"""Replacing personal data in texts by keyed pseudonyms of the same format.

Numbers and dates are permuted within their own format by a keyed Feistel
network, so equal values become equal pseudonyms in every document and no two
values share one. All steps are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import free_name

ROUNDS = 8

# What counts as personal data. A match starts where no letter or digit precedes
# it; every repetition is bounded, so long texts are scanned in linear time.
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
IP = _START + r"(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)" + _END
DATE = _START + r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})" + _END
NATIONAL = _START + r"\d{3}-\d\d-\d{4}(?!-?\d)" + _END
PHONE = r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _END
CARD = _START + r"\d(?:[ -]?\d){12,18}" + _END
TOKEN = _START + r"(?=[0-9a-fA-F]{0,63}\d)(?=[0-9a-fA-F]{0,63}[a-fA-F])[0-9a-fA-F]{32,64}" + _END
BEFORE_CARDS = "|".join((EMAIL, IP, DATE, NATIONAL, PHONE))

# Where card numbers are looked for: numbers with one space or hyphen between them, 13 digits or
# more in all. The row of numbers ends where other personal data, an expiry date or a time begins.
NUMBERS = (_START + r"(?=\d(?:[ -]?\d){12})\d++" + _END
           + rf"(?:[ -](?!{IP}|{DATE}|{NATIONAL}|{PHONE}|\d\d?[/:]\d)\d++{_END})*+")


def _card_start(*groupings: tuple[int, ...]) -> str:
    """Matches before a number written in one of these groups, and captures it; a year is no first group."""
    written = "|".join(mark.join(rf"\d{{{size}}}" for size in sizes) for sizes in groupings for mark in " -")
    return _START + rf"(?!(?:19|20)\d\d[ -])(?=(\d{{13,19}}|{written}){_END})"


USUAL_CARD = _card_start((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (4, 3, 3, 3), (6, 13))
LONG_CARD = _card_start((4, 4, 4, 4, 3))


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def _draw(key: str, format_: str, turn: Column, half: Column, size: Column) -> Column:
    """A keyed pseudo-random number below ``size`` that depends on the other half."""
    text = F.concat_ws("|", F.lit(key), F.lit(format_), turn.cast("string"), half.cast("string"), size.cast("string"))
    return F.pmod(F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long"), size)


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, format_: str) -> Column:
    """Permute the pairs of numbers below the two sizes; a struct ``left, right``.

    Each round adds a keyed function of one half to the other, modulo its size,
    which can be undone whatever the function is.
    """
    def turn(halves: Column, i: Column) -> Column:
        to_left = i % 2 == 0
        return F.struct(
            F.when(to_left, F.pmod(halves["left"] + _draw(key, format_, i, halves["right"], left_size), left_size))
            .otherwise(halves["left"]).alias("left"),
            F.when(to_left, halves["right"])
            .otherwise(F.pmod(halves["right"] + _draw(key, format_, i, halves["left"], right_size), right_size))
            .alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, format_: str) -> Column:
    """Another string of as many digits (2 to 19), one to one."""
    size = F.length(digits)
    first = F.floor(size / 2).cast("int")

    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    halves = permute(F.substr(digits, F.lit(1), first), F.substr(digits, first + 1), power(first), power(size - first),
                     key, format_)
    return F.transform(F.array(halves), lambda h: F.concat(
        F.lpad(h["left"].cast("string"), first, "0"), F.lpad(h["right"].cast("string"), size - first, "0")))[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    def letter(i: Column) -> Column:
        here = F.substr(shape, i, F.lit(1))
        return F.when(here.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(shape, F.lit(1), i))), F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), letter), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit counts once, the one before it twice, and so on."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when((F.length(digits) - i) % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _personal_data(text: Column) -> Column:
    """The pattern of all personal data in a text, with the valid card numbers that stand in it.

    Only the check digit tells where a card number ends and a number beside it
    begins, so the numbers are checked first. Of valid ones that begin at the
    same place, 16 digits in fours come before 19, and both before a whole row
    of numbers in other groups.
    """
    rows = F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(0))
    lines = F.array_join(rows, "\n")
    written = F.concat(*[F.regexp_extract_all(lines, F.lit(start), F.lit(1)) for start in (USUAL_CARD, LONG_CARD)], rows)
    cards = F.filter(F.array_distinct(written), lambda c: c.rlike(_whole(CARD)) & (_check_sum(_digits(c)) % 10 == 0))
    return F.transform(F.array(cards), lambda c: F.when(F.size(c) > 0, F.concat(
        F.lit(f"{BEFORE_CARDS}|{_START}(?:"), F.array_join(c, "|"), F.lit(f"){_END}|{TOKEN}")))
        .otherwise(f"{BEFORE_CARDS}|{TOKEN}"))[0]


def _card(value: Column, key: str) -> Column:
    payload = permute_digits(F.substr(_digits(value), F.lit(1), F.length(_digits(value)) - 1), key, "card")
    return F.transform(F.array(payload), lambda p: _refill(
        value, F.concat(p, F.pmod(-_check_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string"))))[0]


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    country = F.substr(digits, F.lit(1), F.length(digits) - 10)
    return _refill(value, F.concat(country, permute_digits(F.right(digits, F.lit(10)), key, "phone")))


def _address(value: Column, key: str) -> Column:
    byte = F.split(value, r"\.").cast("array<int>")
    sizes = F.lit(65536).cast("long")
    halves = permute(byte[0] * 256 + byte[1], byte[2] * 256 + byte[3], sizes, sizes, key, "ip")
    return F.transform(F.array(halves), lambda h: F.concat_ws(
        ".", *[part.cast("int").cast("string") for half in (h["left"], h["right"]) for part in (F.floor(half / 256), half % 256)]))[0]


_CYCLE_DAYS, _CYCLE_LEFT = 10_227, 21  # days of 28 years; 10,227 = 21 * 487
_FIRST_YEAR, _LAST_YEAR = 1901, 2096  # 28-year cycles without an irregular leap year


def _as_date(value: Column) -> Column:
    """The calendar day, null if there is none: year-month-day, or day and month in either order."""
    plain = F.regexp_replace(value, "[./]", "-")
    return F.coalesce(*[F.try_to_timestamp(plain, F.lit(f)) for f in ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy")]).cast("date")


def _late_day(day: Column, cycle: Column, key: str) -> Column:
    """Another day after the 12th of its month, within the same 28 years.

    Days up to the 28th are permuted together, as every month has them; the 29th, 30th and
    31st among the months that have them, and February 29 among leap years.
    """
    month, number = F.month(day), F.dayofmonth(day)
    leap = (month == 2) & (number == 29)
    months = F.when(number <= 28, F.sequence(F.lit(1), F.lit(12))).when(leap, F.array(F.lit(2))).when(
        number == 31, F.array(*map(F.lit, (1, 3, 5, 7, 8, 10, 12)))).otherwise(F.array(*map(F.lit, (1, *range(3, 13)))))
    days = F.when(number <= 28, 16).otherwise(1)  # the 13th to the 28th, or this day alone
    step = F.when(leap, 4).otherwise(1)
    years = F.year(day) - F.year(cycle)
    place = (F.array_position(months, month) - 1) * days + F.when(number <= 28, number - 13).otherwise(0)
    halves = permute(F.floor(years / step), place, (28 / step).cast("long"), (F.size(months) * days).cast("long"), key, "late-day")
    return F.transform(F.array(halves), lambda h: F.make_date(
        (F.year(cycle) + h["left"] * step + F.when(leap, 3).otherwise(0)).cast("int"),
        F.get(months, F.floor(h["right"] / days).cast("int")),
        F.when(number <= 28, h["right"] % days + 13).otherwise(number).cast("int")))[0]


def _date(value: Column, key: str) -> Column:
    """Another day of the same 28 years, written in the same format.

    A date that can be read day first is taken so. One that can only be month first
    becomes another such date, so that no two days share a pseudonym.
    """
    day = _as_date(value)
    cycle = F.make_date(F.year(day) - (F.year(day) - _FIRST_YEAR) % 28, F.lit(1), F.lit(1))
    place = F.datediff(day, cycle)
    right_size = _CYCLE_DAYS // _CYCLE_LEFT
    halves = permute(F.floor(place / right_size), place % right_size, F.lit(_CYCLE_LEFT).cast("long"),
                     F.lit(right_size).cast("long"), key, "date")
    new = F.transform(F.array(halves), lambda h: F.date_add(cycle, (h["left"] * right_size + h["right"]).cast("int")))[0]
    plain = F.regexp_replace(value, "[./]", "-")
    day_first = F.try_to_timestamp(plain, F.lit("dd-MM-yyyy")).isNotNull()
    mark = F.when(value.contains("/"), "/").otherwise(".")
    written = F.when(day_first, F.date_format(new, "dd-MM-yyyy")).otherwise(F.date_format(_late_day(day, cycle, key), "MM-dd-yyyy"))
    return F.when(value.rlike(r"^\d{4}-"), F.date_format(new, "yyyy-MM-dd")).otherwise(F.replace(written, F.lit("-"), mark))


def _letters(value: Column, key: str, format_: str) -> Column:
    """Keyed hexadecimal letters for values without a number format, equal for equal values."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(format_), F.lower(value)), 256)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it looks, when it is valid, and its pseudonym."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    pseudonym: Callable[[Column, str], Column]


KINDS = (
    Kind("email", EMAIL, lambda v: F.lit(True),
         lambda v, key: F.concat(F.lit("user-"), F.left(_letters(v, key, "email"), F.lit(12)), F.lit("@example.com"))),
    Kind("ip", IP, lambda v: F.lit(True), _address),
    Kind("date", DATE, lambda v: F.coalesce(F.year(_as_date(v)).between(_FIRST_YEAR, _LAST_YEAR), F.lit(False)), _date),
    Kind("national_id", NATIONAL, lambda v: F.lit(True), lambda v, key: _refill(v, permute_digits(_digits(v), key, "national"))),
    Kind("phone", PHONE, lambda v: F.lit(True), _phone),
    Kind("card", CARD, lambda v: _check_sum(_digits(v)) % 10 == 0, _card),
    Kind("token", TOKEN, lambda v: F.lit(True), lambda v, key: F.left(_letters(v, key, "token"), F.length(v))),
)


def pseudonymize(docs: DataFrame, key: str, *, text_col: str = "text", found: str | None = None) -> DataFrame:
    """Replace personal data in ``text_col`` by pseudonyms that depend on ``key`` and the value.

    Replaced are e-mail addresses, IP addresses, dates that exist, national ids,
    phone numbers, card numbers with a right check digit (the pseudonym has one
    too) and access tokens. A card number may stand beside other numbers if it
    is unbroken or in usual groups, and may have any groups if it stands alone.
    Other text stays as it is, letter for letter, numbers that fail their check
    included. With ``found``, a column of that
    name lists each replaced value's ``kind, start, length, pseudonym``; start
    counts characters from 1 in the original text.

    Null texts stay null, empty ones empty; no row is added or removed, and all
    other columns are kept.
    """
    text, pieces, values = F.col(f"`{text_col}`"), free_name(docs, "pieces"), free_name(docs, "values")
    pattern = free_name(docs, "pattern")

    def replaced(value: Column) -> Column:
        kind = name = None
        for one in KINDS:
            test = value.rlike(_whole(one.pattern)) & one.valid(value)
            kind = F.when(test, one.pseudonym(value, key)) if kind is None else kind.when(test, one.pseudonym(value, key))
            name = F.when(test, one.name) if name is None else name.when(test, one.name)
        return F.struct(value.alias("value"), name.alias("kind"), kind.alias("pseudonym"))

    likely = text.rlike("[0-9@]")
    split = docs.withColumn(pattern, F.when(likely, _personal_data(text))).withColumns({
        pieces: F.split(text, F.col(pattern), -1),
        values: F.transform(F.regexp_extract_all(text, F.col(pattern), F.lit(0)), replaced)})
    new_text = F.when(F.size(values) > 0, F.array_join(F.zip_with(
        pieces, values, lambda piece, v: F.concat(piece, F.coalesce(v["pseudonym"], v["value"], F.lit("")))), "")).otherwise(text)
    columns = [new_text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != found]
    if found:
        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["piece"])
            entry = F.struct(pair["v"]["kind"].alias("kind"), start.alias("start"),
                             F.length(pair["v"]["value"]).alias("length"), pair["v"]["pseudonym"].alias("pseudonym"))
            return F.struct((start + F.coalesce(F.length(pair["v"]["value"]), F.lit(0))).alias("at"),
                            F.concat(state["spans"], F.array(entry)).alias("spans"))

        pairs = F.zip_with(pieces, values, lambda piece, v: F.struct(piece.alias("piece"), v.alias("v")))
        none = F.array().cast("array<struct<kind:string,start:int,length:int,pseudonym:string>>")
        spans = F.aggregate(pairs, F.struct(F.lit(1).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
        columns.append(F.coalesce(F.filter(spans, lambda s: s["kind"].isNotNull()), none).alias(found))
    return split.select(columns)
