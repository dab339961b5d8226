"""Pseudonyms for personal data that keep each value's format.

Card numbers of known issuers that pass their check digit, international and
national phone numbers, IPv4 addresses and dates in numbers or with English months
are permuted within their format by a keyed Feistel network, so equal values stay
equal in all documents, different ones stay different, and a card number still
passes its check.  The names in e-mail addresses become keyed hashes.  Everything is
built from SQL functions.

Card numbers are written solid or in their issuer's groups.  Numbers inside a long
row of other numbers are data, not cards or phone numbers, and stay.  Dates outside
1900-01-01 to 2099-08-04 stay as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_YEAR, _MONTH, _DAY = "(?:19|20)[0-9]{2}", "(?:1[0-2]|0?[1-9])", "(?:3[01]|[12][0-9]|0?[1-9])"
_MONTH_NAME = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
#: So many numbers in a row, on one side of a number, make it part of a row of data.
_ROW = 13
_ROW_BEFORE = "[0-9]{1,6}[ -]" * _ROW
_NOT_BEFORE_ROW = rf"(?!(?:[ -][0-9]{{1,6}}){{{_ROW}}})"
#: First digits of card numbers, and the groups of digits in which they are written.
_ISSUERS = [
    ("4", (19,)),
    ("4|5[1-5]|2[2-7]|35|6", (4, 4, 4, 4)),
    ("3[47]", (4, 6, 5)),
    ("3[0689]", (4, 6, 4)),
    ("4", (13,)),
]
_CARD = "|".join(
    f"(?={first})" + sign.join(f"[0-9]{{{n}}}" for n in groups) + "(?![0-9])" for first, groups in _ISSUERS for sign in ("", " ", "-")
)
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"\+[0-9]{1,3} ?(?:\([0-9]{2,4}\) ?)?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,3}(?![0-9])",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "date": rf"(?<![0-9-]){_YEAR}(?<x>[./-])(?:0[1-9]|1[0-2])\k<x>(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
    rf"|(?<![0-9./-])(?:{_DAY}(?<y>[./-]){_MONTH}\k<y>|{_MONTH}(?<z>[/-]){_DAY}\k<z>){_YEAR}(?![0-9-])"
    rf"|(?<![0-9A-Za-z])(?:{_DAY} {_MONTH_NAME}|{_MONTH_NAME} {_DAY}),? {_YEAR}(?![0-9])",
    "card": rf"(?<![0-9])(?=[2-6])(?<!{_ROW_BEFORE})(?:{_CARD}){_NOT_BEFORE_ROW}",
    "national": r"(?<![0-9])(?<![0-9]-)(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9])"
    rf"{_NOT_BEFORE_ROW}(?<!{_ROW_BEFORE}[0-9]{{3}}[ -][0-9]{{3}}[ -][0-9]{{4}})"
    r"|(?<![0-9.,])(?<![0-9]-)\(?0[1-9](?:[ /)-]{0,2}[0-9]){7,10}(?![0-9]|[ -][0-9])",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: Dates from 1900-01-01 on that are permuted among themselves: 270 x 270 days.
_DAYS = 270


def permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed one-to-one mapping of ``0 .. left * right - 1`` onto itself."""

    def step(state: Column, i: Column) -> Column:
        secret = F.concat_ws(":", F.lit(key), F.lit(kind), left.cast("string"), right.cast("string"), i.cast("string"), state.b.cast("string"))
        drawn = F.conv(F.substring(F.sha2(secret.cast("binary"), 256), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, left).otherwise(right)
        return F.struct(state.b.alias("a"), F.pmod(state.a + F.pmod(drawn, size), size).alias("b"))

    start = F.struct(F.floor(F.try_divide(value.cast("decimal(20,0)"), right)).cast("long").alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s.a * right + s.b)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits, permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    moved = permute(digits.cast("long"), _power_of_ten(half), _power_of_ten(n - half), key, kind)
    return F.lpad(moved.cast("string"), n, "0")


def luhn_sum(digits: Column) -> Column:
    """Weighted digit sum; a number with its check digit is valid when it is a multiple of 10."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(places, F.lit(0), add)


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    seen = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9]", ""))
    letters = F.split(value, "")
    return F.array_join(
        F.transform(letters, lambda c, i: F.when(c.rlike("[0-9]"), F.substr(digits, seen(i), F.lit(1))).otherwise(c)), ""
    )


def _digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """NULL for a number that does not pass its check."""
    digits = _digits_of(value)
    payload = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(F.lit(10) - F.pmod(luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)), F.lit(10))
    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, F.concat(payload, check.cast("string"))))


def _phone(value: Column, key: str) -> Column:
    """Country code and leading zero stay."""
    prefix = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ (])|\(?0(?=[1-9])|1(?=[ .-]))", 1)
    number = F.substr(value, F.length(prefix) + 1, F.length(value))
    return F.concat(prefix, _refill(number, _permute_digits(_digits_of(number), key, "phone")))


def _date(value: Column, key: str) -> Column:
    """Equal dates stay equal in all formats; NULL for a day that does not exist.

    Numbers with ``/`` or ``-`` read month first where they can.  The others stay
    among the days that only read day first, so no two dates become one.
    """
    sign = F.regexp_extract(value, "[./-]", 0)
    short = value.rlike("(?<![0-9])[0-9](?![0-9])")
    day, month = F.when(short, "d").otherwise("dd"), F.when(short, "M").otherwise("MM")
    name, comma = F.when(value.rlike("[a-z]{3}"), "MMMM").otherwise("MMM"), F.when(value.contains(","), ",").otherwise("")
    day_first = value.rlike("^(?:1[3-9]|[23][0-9])[/-]")
    form = (
        F.when(value.rlike("^[0-9]{4}"), F.concat(F.lit("yyyy"), sign, F.lit("MM"), sign, F.lit("dd")))
        .when(value.rlike("^[0-9]+ "), F.concat(F.lit("d "), name, comma, F.lit(" yyyy")))
        .when(value.rlike("^[A-Z]"), F.concat(name, F.lit(" d"), comma, F.lit(" yyyy")))
        .when(day_first | (sign == "."), F.concat(day, sign, month, sign, F.lit("yyyy")))
        .otherwise(F.concat(month, sign, day, sign, F.lit("yyyy")))
    )
    first, size = F.lit("1900-01-01").cast("date"), F.lit(_DAYS).cast("long")
    number = F.date_diff(F.call_function("try_to_date", value, form), first).cast("long")
    clashes = lambda n: day_first & (F.dayofmonth(F.date_add(first, n.cast("int"))) <= 12)
    step = lambda n, i: F.when((i == 0) | clashes(n), permute(n, size, size, key, "date")).otherwise(n)
    moved = F.aggregate(F.sequence(F.lit(0), F.lit(60)), number, step)
    return F.when(number.between(0, _DAYS**2 - 1), F.call_function("date_format", F.date_add(first, moved.cast("int")), form))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate; a candidate that is not valid stays as it is."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o)
    moved = permute(address, F.lit(65536).cast("long"), F.lit(65536).cast("long"), key, "ip")
    ip = F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda n: F.pmod(F.floor(moved / F.pow(F.lit(2), n)), F.lit(256)).cast("string")), ".")

    address_parts = F.split(value, "@")
    name = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(value)).cast("binary"), 256)
    email = F.concat(F.lit("user-"), F.substring(name, 1, 12), F.lit("@"), F.get(address_parts, F.lit(1)))
    return (
        F.when(is_a("email"), email)
        .when(is_a("card"), F.coalesce(_card(value, key), value))
        .when(is_a("phone") | is_a("national"), _phone(value, key))
        .when(is_a("ip"), ip)
        .when(is_a("date"), F.coalesce(_date(value, key), value))
        .otherwise(value)
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the whole ``text`` with pseudonyms, and ``n_replaced``.

    Equal values get equal pseudonyms under the same ``key``.  Text between the
    values is unchanged; NULL stays NULL with nothing replaced.  One row comes back
    per input row, and other columns are ignored.  The work grows with the length of
    a text, also where it is one long row of numbers.
    """
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("values"))
    changed = found.withColumn("pseudonyms", F.transform("values", lambda value: pseudonym(value, key)))
    gaps = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(gaps, "pseudonyms", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    counts = F.zip_with("values", "pseudonyms", lambda old, new: (old != new).cast("int"))
    n_replaced = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    return changed.select(
        "doc_id",
        F.when(F.size("values") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_replaced).alias("n_replaced"),
    )
