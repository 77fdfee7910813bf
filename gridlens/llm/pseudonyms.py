"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Phone, card, account and social security numbers, IP addresses and dates are
run through a keyed Feistel permutation of their own value range and written
back with the separators they had. The names of e-mail addresses are permuted
among all names of the same shape at one host. Under one key equal values always become
the same pseudonym, so records stay linked across documents, and different
values never collide. Numbers that fail their own validity rules (check digit,
number ranges, calendar) are no personal data and stay. All of it is SQL expressions; a text is
rewritten where it lies, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.sqltools import bind, replace_matches

ROUNDS = 8
#: Dates from 1900-01-01 on are permuted among 250 x 292 days, which end in November 2099.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (250, 292)

_START, _END = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}"
ADDRESS = rf"(?<![A-Za-z0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[A-Za-z0-9])"
DATE = _START + r"(?:(?:19|20)\d\d-[01]?\d-[0-3]?\d|[0-3]?\d(?<dot>[/.-])[0-3]?\d\k<dot>(?:19|20)\d\d)" + _END
PHONE = (
    r"(?<![A-Za-z0-9])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})" + _END
)
#: Social security numbers have no area 000, 666 or 900 to 999, no group 00 and no serial number 0000.
SOCIAL = _START + r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}" + _END
#: Country calling codes: those of one and two digits; all others have three.
COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ACCOUNT = _START + r"(?:\d{13,19}|\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{1,7}|\d{6}\k<gap>\d{5}))" + _END
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL, ACCOUNT))


def keyed_number(key: str, *parts: Column | str) -> Column:
    """A number below 2**60 that only the key's owner can compute from ``parts``."""
    said = F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    inner = F.sha2(said.cast("binary"), 256)
    outer = F.sha2(F.concat_ws("|", F.lit(key), inner).cast("binary"), 256)
    return F.conv(F.substring(outer, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, domain: Column | str) -> Column:
    """Keyed permutation of all pairs (left, right) with left < sizes[0] and right < sizes[1].

    A Feistel network with modular addition: each round adds a keyed function
    of one half to the other. Any two sizes work.
    """
    first, second = (F.lit(size).cast("long") for size in sizes)

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        noise = keyed_number(key, domain, turn, F.when(even, state["r"]).otherwise(state["l"]))
        return F.struct(
            F.when(even, F.pmod(state["l"] + noise, first)).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(F.pmod(state["r"] + noise, second)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _power_of_ten(exponent: Column) -> Column:
    return F.rpad(F.lit("1"), exponent + 1, "0").cast("long")


def permute_digits(digits: Column, key: str, domain: str) -> Column:
    """Keyed permutation of the digit strings of one length (2 to 36 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    mixed = permute(
        F.substring(digits, F.lit(1), half).cast("long"),
        F.substring(digits, half + 1, rest).cast("long"),
        (_power_of_ten(half), _power_of_ten(rest)),
        key,
        F.concat(F.lit(domain), F.length(digits).cast("string")),
    )
    return bind(mixed, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))


def refill(shape: Column, digits: Column) -> Column:
    """Write ``digits`` over the digits of ``shape`` from left to right; other characters stay."""
    empty = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def step(state: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(digit, F.substring(digits, state["at"], F.lit(1))).otherwise(char)).alias("out"),
            (state["at"] + digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(shape, ""), empty, step, lambda state: state["out"])


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes ``payload`` a valid card number."""
    doubled = F.transform(
        F.split(F.reverse(payload), ""),
        lambda char, place: bind(char.cast("int") * F.when(place % 2 == 0, 2).otherwise(1), lambda n: n - F.when(n > 9, 9).otherwise(0)),
    )
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, n: total + n), F.lit(10))


def _account(found: Column, key: str) -> Column:
    """Permute all digits but the check digit and write the right one after them; a number with a wrong one stays."""

    def change(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        new = bind(permute_digits(payload, key, "account"), lambda new: F.concat(new, luhn_digit(new).cast("string")))
        valid = F.right(digits, F.lit(1)) == luhn_digit(payload).cast("string")
        return F.when(valid, refill(found, new)).otherwise(found)

    return bind(F.regexp_replace(found, r"\D", ""), change)


def _social(found: Column, key: str) -> Column:
    """Permute all valid numbers: 898 areas times 99 groups, and 9999 serial numbers."""
    area, group, serial = (part.cast("long") for part in (F.substring(found, 1, 3), F.substring(found, 5, 2), F.substring(found, 8, 4)))
    place = (area - 1 - (area > 666).cast("long")) * 99 + group - 1
    new = permute(place, serial - 1, (898 * 99, 9999), key, "social")

    def write(mixed: Column) -> Column:
        new_area = F.floor(mixed["l"] / 99) + 1
        parts = (new_area + (new_area > 665).cast("long"), 3), (mixed["l"] % 99 + 1, 2), (mixed["r"] + 1, 4)
        return F.concat_ws("-", *[F.lpad(part.cast("string"), width, "0") for part, width in parts])

    return bind(new, write)


def _phone(found: Column, key: str) -> Column:
    """Permute all digits after the country code."""
    code = F.regexp_extract(found, COUNTRY, 1)
    return bind(
        F.regexp_replace(found, r"\D", ""),
        lambda digits: bind(
            F.length(code),
            lambda known: refill(
                found,
                F.concat(
                    F.substring(digits, F.lit(1), known),
                    permute_digits(F.substring(digits, known + 1, F.length(digits) - known), key, "phone"),
                ),
            ),
        ),
    )


def _address(found: Column, key: str) -> Column:
    """Permute all IPv4 addresses."""
    sizes = (1 << 16, 1 << 16)
    mixed = bind(
        F.transform(F.split(found, r"\."), lambda octet: octet.cast("long")),
        lambda p: permute(p[0] * 256 + p[1], p[2] * 256 + p[3], sizes, key, "address"),
    )
    return bind(
        mixed,
        lambda m: F.concat_ws(
            ".", *[octet.cast("string") for half in (m["l"], m["r"]) for octet in (F.floor(half / 256), half % 256)]
        ),
    )


def _date(found: Column, key: str) -> Column:
    """Permute valid dates; one that no calendar has, or outside the range, stays.

    The day comes first where that gives a date, else the month. Dates without
    leading zeros get none.
    """
    short, full = found.rlike(r"\b\d\b"), F.regexp_replace(found, r"\b(\d)\b", "0$1")
    digits = F.regexp_replace(full, r"\D", "")
    year_first, day_first, month_first = "yyyyMMdd", "ddMMyyyy", "MMddyyyy"
    first, span = F.lit(FIRST_DAY).cast("date"), DAY_FACTORS[0] * DAY_FACTORS[1]
    iso, by_day = found.rlike("^[0-9]{4}"), F.try_to_timestamp(digits, F.lit(day_first)).isNotNull()
    layout = F.when(iso, year_first).when(by_day, day_first).otherwise(month_first)
    day = F.try_to_timestamp(digits, layout).cast("date")

    def move(number: Column) -> Column:
        new = permute(F.floor(number / DAY_FACTORS[1]), number % DAY_FACTORS[1], DAY_FACTORS, key, "date")
        days = bind(new, lambda m: (m["l"] * DAY_FACTORS[1] + m["r"]).cast("int"))
        written = bind(
            F.date_add(first, days),
            lambda moved: F.when(iso, F.date_format(moved, year_first))
            .when(by_day, F.date_format(moved, day_first))
            .otherwise(F.date_format(moved, month_first)),
        )
        new_date = bind(refill(full, written), lambda said: F.when(short, F.regexp_replace(said, r"\b0(\d)\b", "$1")).otherwise(said))
        return F.when(number.between(0, span - 1), new_date).otherwise(found)

    return bind(F.date_diff(day, first), move)


def _shift(name: Column, noise: Column) -> Column:
    """Move every letter on within the alphabet and every digit within 0 to 9, each by its own part of ``noise``."""

    def move(char: Column, place: Column) -> Column:
        step = F.conv(F.substring(noise, place * 4 % 128 + 1, F.lit(4)), 16, 10).cast("int")
        letter = F.char(97 + (F.ascii(char) - 97 + step) % 26)
        return F.when(char.between("a", "z"), letter).when(char.between("0", "9"), ((char.cast("int") + step) % 10).cast("string")).otherwise(char)

    return F.array_join(F.transform(F.split(name, ""), move), "")


def _email(found: Column, key: str) -> Column:
    """Permute the names of one shape at one host; upper and lower case are the same, and the host stays."""
    name, host = F.lower(F.substring_index(found, "@", 1)), F.lower(F.substring_index(found, "@", -1))
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("l"), F.substring(name, half + 1, F.length(name)).alias("r"))

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        noise = lambda side: F.sha2(F.concat_ws("|", F.lit(key), F.sha2(F.concat_ws("|", F.lit(key), host, turn.cast("string"), F.length(name).cast("string"), side), 512)), 512)
        return F.struct(
            F.when(even, _shift(state["l"], noise(state["r"]))).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(_shift(state["r"], noise(state["l"]))).alias("r"),
        )

    mixed = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)
    return bind(mixed, lambda m: F.concat(m["l"], m["r"], F.lit("@"), F.substring_index(found, "@", -1)))


def pseudonym(found: Column, key: str) -> Column:
    """Pseudonym of one matched value, by its format."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
        .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
        .when(found.rlike(f"^(?:{ACCOUNT})$"), _account(found, key))
        .when(found.rlike(f"^(?:{SOCIAL})$"), _social(found, key))
        .otherwise(_phone(found, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal numbers, dates and e-mail addresses in ``text`` by keyed pseudonyms of the same format.

    ``key`` is the secret that ties equal values together; keep it outside the
    data. Card numbers keep a right check digit and dates stay real dates; numbers
    that are no valid card, social security number or date stay as they are. Every row comes back with its other columns
    unchanged, whatever their names. NULL and empty texts and texts without a
    match stay as they are; repeated rows change alike.
    """
    return docs.withColumn(text, replace_matches(F.col(f"`{text}`"), PERSONAL, lambda found: pseudonym(found, key)))
