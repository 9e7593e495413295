"""Personal data replaced by pseudonyms of the same format.

Card numbers, phone numbers, network addresses, social security numbers and
dates are checked, numbered within their format and permuted by a keyed Feistel
network over exactly that range: the result is valid again, different values stay
different, and equal values stay linked across documents.  Mail names and access
keys are permuted letter by letter the same way.  Who holds the key can reverse it.

Phone numbers are found with a + and their country's number, in any grouping, or
as 3-3-4 digits.  Dates are found with a year of four digits from 1900 to 2099, first
or last.  With slashes 5/4/1999 is the 4th of May, with dots or hyphens the 5th of
April; the other order is read where only that gives a month.  Names of months,
years of two digits and other national phone numbers are not found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 10
_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_SECRET = (r"""\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?)[A-Za-z0-9_/+.-]{12,}""")
_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
_DATE = "|".join((
    r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])",
    r"(?<!\d|\d[./])(?:(?:19|20)\d\d(?:/\d\d?/|\.\d\d?\.)\d\d?|\d\d?(?:/\d\d?/|\.\d\d?\.)(?:19|20)\d\d)(?![./]?\d)",
    r"(?<![\d-])\d\d?-\d\d?-(?:19|20)\d\d(?![\d-])"))
_SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_MORE = rf"(?:[ .()/-]{{0,2}}(?!{_DATE})\d)"
# Where a country's numbers have one length, a number that follows is not taken for a part.
_PHONE = "|".join((
    r"(?<![\d(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    *(rf"(?<!\d)\+(?:{countries})(?: ?\(0\))?{_MORE}{{{size}}}(?!\d)" for countries, size in (
        ("[17]|20|30|44|52|63|9[012]", 10), ("27|3[134]|4[18]|61|351|420", 9), ("4[57]|65|852", 8))),
    rf"(?<!\d)\+\d{_MORE}{{7,14}}(?!\d)"))
_CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
_NUMBER = "|".join((_ADDRESS, _DATE, _SOCIAL, _PHONE))
# Numbers with at most two marks between them; none of them begins a mail name.
_RUN = r"(?<!\d)[+(.-]{0,2}(?=\d(?:[ .()/-]{0,2}\d){3})(?:(?:(?<!\d)|[ .()/-]{1,2})(?![\w.%+-]{1,64}+@)\d++)++[.-]?"
_ANY = "|".join((_EMAIL, _SECRET, _RUN))


def _grouped(first: str, more: int) -> str:
    """So many digits after the first ones, in groups of three or more."""
    return rf"(?=\d{{4}}){first}(?:(?:[ -](?=\d{{3}}))?\d){{{more}}}(?!\d)"


# Where a card may stand among other numbers, likelier forms first: the lengths
# of the large issuers, numbers without gaps, then the rarer lengths.
_CARDS = [rf"(?<![\d+])(?=({form}))" for form in (
    "|".join((_grouped("4", 15), _grouped("5[0-8]", 14), _grouped("6", 15), _grouped("2[2-7]", 14), _grouped("3[47]", 13), _grouped("3[0689]", 12))),
    r"\d{13,19}(?!\d)", *(_grouped("[456]", size - 1) for size in (19, 18, 17, 13)))]


def _noise(key: str, *parts: Column) -> Column:
    """A keyed number below 2**60."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted_number(value: Column, a: int | Column, b: int | Column, key: str) -> Column:
    """A keyed permutation of the integers from 0 to ``a * b - 1``, below 2**52."""

    def step(state: Column, i: Column) -> Column:
        left, right = state["l"], state["r"]
        return F.struct(F.when(i % 2 == 0, (left + _noise(key, i, right)) % a).otherwise(left).alias("l"),
                        F.when(i % 2 == 1, (right + _noise(key, i, left)) % b).otherwise(right).alias("r"))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, step, lambda s: s["l"] * b + s["r"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)


def permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of the texts with the same pattern of ASCII letters and digits."""

    def moved(half: Column, by: Column, i: Column) -> Column:
        def move(c: Column, k: Column) -> Column:
            noise = _noise(key, i, k, by)
            code = F.ascii(c)
            into = lambda first, size: F.char(first + (code - first + noise) % size)
            return (F.when(code.between(48, 57), into(48, 10)).when(code.between(65, 90), into(65, 26))
                    .when(code.between(97, 122), into(97, 26)).otherwise(c))
        return F.array_join(F.transform(_characters(half), move), "")

    def step(state: Column, i: Column) -> Column:
        left, right = state["l"], state["r"]
        return F.struct(F.when(i % 2 == 0, moved(left, right, i)).otherwise(left).alias("l"),
                        F.when(i % 2 == 1, moved(right, left, i)).otherwise(right).alias("r"))

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), middle).alias("l"),
                     F.substring(text, middle + 1, F.length(text)).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, step, lambda s: F.concat(s["l"], s["r"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(pattern: Column, digits: Column) -> Column:
    """The pattern with its digits replaced, in order."""
    place = lambda i: F.length(_digits(F.substring(pattern, F.lit(1), i + 1)))
    return F.array_join(F.transform(_characters(pattern), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _padded(number: Column, size: int | Column) -> Column:
    return F.lpad(number.cast("string"), size, "0")


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes a card number of these digits."""
    doubled = F.transform(_characters(F.reverse(payload)), lambda c, i: F.when(i % 2 == 0, (2 * c.cast("int")) % 10 + F.floor(c.cast("int") / 5)).otherwise(c.cast("int")).cast("long"))
    total = F.aggregate(doubled, F.expr("0L"), lambda s, x: s + x)
    return ((10 - total % 10) % 10).cast("string")


def _is_card(digits: Column) -> Column:
    return luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    # The first digits name the issuer and stay; the last eleven before the check digit are the account.
    account = permuted_number(F.right(payload, F.lit(11)).cast("long"), 10 ** 5, 10 ** 6, key + "card")
    new = F.concat(F.substring(payload, F.lit(1), F.length(payload) - 11), _padded(account, 11))
    return F.when(_is_card(digits), _refilled(found, F.concat(new, luhn_digit(new)))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    # The country stays, and so does a zero in brackets, which is not dialled from abroad.
    national = F.length(F.regexp_replace(_digits(F.regexp_replace(found, r"\(0\)", "")), f"^{_COUNTRY}", ""))
    size = F.when(found.startswith("+"), F.least(national, F.lit(10))).otherwise(10)

    def renumbered(n: Column) -> Column:
        power = lambda x: F.round(F.pow(F.lit(10), F.floor(x / 2))).cast("long")
        number = permuted_number(F.right(digits, n).cast("long"), power(n), power(n + 1), key + "phone")
        return _refilled(found, F.concat(F.substring(digits, F.lit(1), F.length(digits) - n), _padded(number, n)))

    return _let(size, renumbered)


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.")
    part = lambda i: F.get(parts, F.lit(i)).cast("long")
    number = permuted_number(((part(0) * 256 + part(1)) * 256 + part(2)) * 256 + part(3), 2 ** 16, 2 ** 16, key + "address")
    new = _let(number, lambda n: F.concat_ws(".", *(F.shiftright(n, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0))))
    return F.when(F.forall(parts, lambda p: p.cast("int") < 256), new).otherwise(found)


def _date(found: Column, key: str) -> Column:
    # 1900-01-01 to 2099-12-31 are 17 * 4297 days.
    first = F.lit("1900-01-01").cast("date")
    at = lambda n: F.date_add(first, n.cast("int"))
    permuted = lambda n: permuted_number(n, 17, 4297, key + "date")
    parts, mark = F.split(found, "[./-]"), F.regexp_extract(found, "[./-]", 0)
    part = lambda i: F.get(parts, F.lit(i))
    year_first, slashes = F.length(part(0)) == 4, mark == "/"
    month_first = F.when(slashes, part(0).cast("int") <= 12).otherwise(part(1).cast("int") > 12)
    # Read against the custom of its mark, a date needs a day above 12 to be read so again.
    unusual = ~year_first & (month_first != slashes)
    in_order = lambda y, m, d: F.when(year_first, F.array(y, m, d)).when(month_first, F.array(m, d, y)).otherwise(F.array(d, m, y))
    iso = F.when(year_first, F.concat_ws("-", part(0), _padded(part(1), 2), _padded(part(2), 2))).otherwise(
        F.concat_ws("-", part(2), _padded(F.when(month_first, part(0)).otherwise(part(1)), 2), _padded(F.when(month_first, part(1)).otherwise(part(0)), 2)))
    wide = F.forall(parts, lambda p: F.length(p) > 1)
    short = lambda n: F.when(wide, _padded(n, 2)).otherwise(n.cast("string"))

    def moved(day: Column) -> Column:
        n = F.datediff(day, first).cast("long")
        again = F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(n), lambda s, _: F.when(F.dayofmonth(at(s)) > 12, s).otherwise(permuted(s)))
        new = _let(at(F.when(unusual, again).otherwise(permuted(n))), lambda d: in_order(F.year(d).cast("string"), short(F.month(d)), short(F.dayofmonth(d))))
        return F.when(day.isNotNull(), F.regexp_replace(F.array_join(new, "-"), F.lit("-"), mark)).otherwise(found)

    return _let(F.try_to_date(iso, "yyyy-MM-dd"), moved)


def _social(found: Column, key: str) -> Column:
    # Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999.
    area, group, serial = (F.substring(found, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    index = area - 1 - (area > 666).cast("long")
    number = permuted_number((index * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999, key + "social")
    new = _let(number, lambda n: F.concat_ws(
        "-", _padded(_let(F.floor(n / (99 * 9999)) + 1, lambda at: at + (at >= 666).cast("long")), 3),
        _padded(F.floor(n / 9999) % 99 + 1, 2), _padded(n % 9999 + 1, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, new).otherwise(found)


def _replaced(text: Column, pattern: str, found: Column, body: Callable[[Column], Column]) -> Column:
    """The text with ``body`` of each match; ``found`` are the matches."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.transform(found, body), lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    return F.array_join(pairs, "")


def _marked(run: Column) -> Column:
    """The run with each number that may be personal between < and >, which no run holds.

    A valid card comes first, so that a number beside it cannot hide it.
    """
    unmarked = r"(?![^<>]{0,40}>)"
    mark = lambda text, pattern: F.regexp_replace(text, pattern, F.lit("<$0>"))
    cards = F.filter(F.flatten(F.array(*(F.regexp_extract_all(run, F.lit(form), 1) for form in _CARDS))), lambda c: _is_card(_digits(c)))
    with_cards = F.aggregate(F.array_distinct(cards), run, lambda s, c: mark(s, F.concat(F.lit(r"(?<!\d)"), c, F.lit(r"(?!\d)" + unmarked))))
    long_run = F.length(_digits(run)) > 12
    return mark(mark(F.when(long_run, with_cards).otherwise(run), F.lit(f"(?:{_NUMBER}){unmarked}")), F.lit(_CARD + unmarked))


def _number(found: Column, key: str) -> Column:
    is_a = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(is_a(_ADDRESS), _address(found, key)).when(is_a(_DATE), _date(found, key))
            .when(is_a(_SOCIAL), _social(found, key)).when(is_a(_PHONE), _phone(found, key)).otherwise(_card(found, key)))


def _numbers(run: Column, key: str) -> Column:
    marked = "<[^>]+>"
    inner = lambda m: _let(F.substring(m, F.lit(2), F.length(m) - 2), lambda found: _number(found, key))
    return _let(_marked(run), lambda text: _replaced(text, marked, F.regexp_extract_all(text, F.lit(f"({marked})"), 1), inner))


def _pseudonym(found: Column, key: str) -> Column:
    name, secret = F.substring_index(found, "@", 1), F.regexp_extract(found, r"([A-Za-z0-9_/+.-]+)$", 1)
    prefix = F.when(found.startswith("AKIA"), "AKIA").otherwise(F.substring(found, F.lit(1), F.length(found) - F.length(secret)))
    return (F.when(found.contains("@"), F.concat(permuted_text(name, key + "mail"), F.substring(found, F.length(name) + 1, F.length(found))))
            .when(~found.rlike("[A-Za-z]"), _numbers(found, key))
            .otherwise(F.concat(prefix, permuted_text(F.substring(found, F.length(prefix) + 1, F.length(found)), key + "secret"))))


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced; other columns stay.

    Numbers and dates that fail their format's check are left alone, and so is
    a null text.  Equal rows give equal rows.  Nothing is shuffled.
    """
    text, found = F.col("text"), "_found"
    while found in documents.columns:
        found += "_"
    some = F.size(found) > 0
    new = _replaced(text, _ANY, F.col(found), lambda m: _pseudonym(m, key))
    parts = documents.withColumn(found, F.when(text.rlike("[0-9@=:]|AKIA"), F.regexp_extract_all(text, F.lit(f"({_ANY})"), 1)))
    return parts.withColumn("text", F.when(some, new).otherwise(text)).drop(found)
