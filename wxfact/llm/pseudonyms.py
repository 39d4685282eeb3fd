"""Replace personal data by pseudonyms of the same format.

Numbers and dates that pass their format's own test are permuted with a keyed
Feistel network inside the values of that format: a valid card number becomes
another valid card number, a date another date. The same value always gives the
same pseudonym, so documents stay linked, and whoever has the key can go back.
Values without a numeric range (e-mail addresses, credentials) get letters and
digits from a keyed hash. All of it is built from Spark's own expressions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
SSN = r"(?:(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)|(?!000|666|9)\d{3} (?!00)\d\d (?!0000)\d{4}(?! ?\d))"
MONTH = r"(?:0[1-9]|1[0-2])"
DATE = rf"(?:(?:19|20)\d\d-{MONTH}-[0-3]\d|(?:[0-3]\d/{MONTH}|{MONTH}/[0-3]\d)/(?:19|20)\d\d)(?![\d/-])"
LOCAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
# Card numbers as they are printed: unbroken, 4-6-5 or 4-6-4, 6-13, and any row of fours, in which _card looks for the number.
FOUR = rf"\d{{4}}(?!\d|[ -]\d{{6}}[ -]\d{{4}})(?!(?<=(?:19|20)\d\d)-\d\d-\d\d(?!\d))"
CARD = (
    rf"(?:\d{{13,19}}(?!\d)|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}(?!\d)|\d{{6}}[ -]\d{{13}}(?!\d)"
    rf"|{FOUR}(?:[ -]{FOUR}){{3,}}(?:[ -](?!{SSN}|{LOCAL_PHONE})\d{{3}}(?!\d))?)"
)
# Names before credentials; what follows needs a digit, or an equals sign right before it.
NAMED = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]key)"
# What each kind of value looks like; the first that fits counts.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"
    rf"|(?<={NAMED} ?[=:] ?[\"']?|(?i:bearer) )(?=[^\s\"'=]*\d)[^\s\"'=]{{8,}}|(?<={NAMED}=[\"']?)[^\s\"'=]{{8,}}",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)",
    "ssn": rf"(?<!\d)(?<!\d-){SSN}",
    "date": rf"(?<![\d/.-]){DATE}",
    "phone": rf"(?<![\d+])(?:\+\d{{1,3}}[ .-]?)?{LOCAL_PHONE}"
    r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    # Ten digits in a row as North American numbers go, unless they start with a year and month.
    rf"|(?<![\w+./-])(?!(?:19|20)\d\d{MONTH})[2-9]\d\d[2-9]\d{{6}}(?![\w/-]|\.\d)",
    # Other groupings count only where no value of a known format stands among the digits.
    "card": rf"(?<![\d+]){CARD}"
    rf"|(?<![\d+])(?<!\d[ -])(?!(?:\d{{1,18}}[ -]){{1,18}}(?:{CARD}|{SSN}|{DATE}|{LOCAL_PHONE}))\d(?:[ -]?\d){{12,18}}(?![ -]?\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Cheap test that every text with such a value passes.
HINT = r"[0-9@]|A[KS]IA|(?i:passw|pwd|secret|token|api[_-]?key|access[_-]key|bearer)"
# Days from 1900-01-01 that dates are permuted among: the factors of the network's halves.
DAYS = (270, 271)
# Those of them before 2100.
TWO_CENTURIES = 73_049


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute(value: Column, left: Column, right: Column, key: str, back: bool = False) -> Column:
    """Keyed permutation of the integers from 0 to ``left * right`` - 1.

    A Feistel network whose halves count modulo ``left`` and ``right``; ``back``
    undoes it.
    """
    sign = -1 if back else 1

    def turn(halves: Column, i: Column) -> Column:
        def moved(half: Column, other: Column, size: Column) -> Column:
            step = F.conv(F.left(_digest(key, i, other), F.lit(15)), 16, 10).cast("long")
            return F.pmod(half + sign * F.pmod(step, size), size)

        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(moved(a, b, left).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), moved(b, a, right).alias("b"))
        )

    # Integer division: a double would lose digits of long numbers.
    start = F.struct(((value - F.pmod(value, right)) / right).cast("long").alias("a"), F.pmod(value, right).alias("b"))
    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(rounds, start, turn, lambda s: s["a"] * right + s["b"])


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, F.lit("0")).cast("long")


def permute_digits(digits: Column, key: str, back: bool = False) -> Column:
    """Another run of as many digits (at most 18)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    value = permute(digits.cast("long"), _power(half), _power(size - half), key, back)
    return F.lpad(value.cast("string"), size, F.lit("0"))


def luhn_digit(body: Column) -> Column:
    """The check digit that completes a card number."""
    doubled = F.transform(
        F.split(F.reverse(body), ""),
        lambda c, i: F.when(i % 2 == 0, F.floor(c.cast("int") / 5) + c.cast("int") * 2 % 10).otherwise(c.cast("int")).cast("int"),
    )
    total = F.aggregate(doubled, F.lit(0), lambda s, x: s + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits``, in order."""

    def place(s: Column, c: Column) -> Column:
        digit = c.rlike(r"^\d$")
        text = F.concat(s["text"], F.when(digit, F.substring(digits, s["at"], F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (s["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), place, lambda s: s["text"])


def _card(match: Column, key: str, back: bool) -> Column:
    """Card numbers whose check digit is right change; in a row of fours each may start at any group."""
    digits = F.regexp_replace(match, r"\D", "")

    def other(number: Column) -> Column:
        """The pseudonym, or null if the check digit is wrong."""
        body = F.left(number, F.length(number) - 1)
        changed = permute_digits(body, f"{key}/card", back)
        return F.when(luhn_digit(body) == F.right(number, F.lit(1)), F.concat(changed, luhn_digit(changed)))

    def walk(done: Column, _: Column) -> Column:
        rest = F.substring(digits, F.length(done) + 1, F.length(digits))
        card = F.coalesce(F.when(F.length(rest) >= 16, other(F.left(rest, F.lit(16)))), F.when(F.length(rest) == 19, other(rest)))
        return F.concat(done, F.coalesce(card, F.left(rest, F.lit(4))))

    steps = F.sequence(F.lit(1), F.ceil(F.length(digits) / 4).cast("int"))
    fours = match.rlike(r"^(?:\d{4}[ -]){3}\d{4}(?:[ -]|$)")
    return _refill(match, F.when(fours, F.aggregate(steps, F.lit(""), walk)).otherwise(F.coalesce(other(digits), digits)))


def _ssn(match: Column, key: str, back: bool) -> Column:
    """Permute until the result is a number that can be issued; about one in nine steps goes on."""
    digits = F.regexp_replace(match, r"\D", "")
    valid = r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$"
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(20)),
        permute_digits(digits, f"{key}/ssn", back),
        lambda now, _: F.when(now.rlike(valid), now).otherwise(permute_digits(now, f"{key}/ssn", back)),
    )
    return _refill(match, walked)


def _phone(match: Column, key: str, back: bool) -> Column:
    """The last ten digits change, a country code before them stays; shorter numbers change after the first three digits."""
    digits = F.regexp_replace(match, r"\D", "")
    kept = F.when(F.length(digits) >= 10, F.length(digits) - 10).otherwise(F.lit(3))
    return _refill(match, F.concat(F.left(digits, kept), permute_digits(F.right(digits, F.length(digits) - kept), f"{key}/phone", back)))


def _ip(match: Column, key: str, back: bool) -> Column:
    value = F.aggregate(F.split(match, r"\."), F.lit(0).cast("long"), lambda s, x: s * 256 + x.cast("long"))
    size = F.lit(1 << 16).cast("long")
    other = F.array(permute(value, size, size, f"{key}/ip", back))
    octets = F.transform(other, lambda v: F.concat_ws(".", *[F.shiftright(v, s).bitwiseAND(F.lit(255).cast("long")).cast("string") for s in (24, 16, 8, 0)]))
    return octets[0]


def _date(match: Column, key: str, back: bool) -> Column:
    """Permute until the result is before 2100 and reads the same way round.

    A date with the month first is only told from others by a day above 12, so it becomes another such date.
    """
    first, day_first = F.lit("1900-01-01").cast("date"), F.try_to_date(match, "dd/MM/yyyy")
    iso = match.substr(5, 1) == "-"
    month_first = ~iso & day_first.isNull()
    day = F.datediff(F.coalesce(F.try_to_date(match, "yyyy-MM-dd"), day_first, F.try_to_date(match, "MM/dd/yyyy")), first)
    left, right = (F.lit(n).cast("long") for n in DAYS)

    def step(value: Column) -> Column:
        return permute(value, left, right, f"{key}/date", back)

    def fits(value: Column) -> Column:
        return (value < TWO_CENTURIES) & (~month_first | (F.dayofmonth(F.date_add(first, value.cast("int"))) > 12))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(40)), step(day.cast("long")), lambda now, _: F.when(fits(now), now).otherwise(step(now)))
    other = F.date_add(first, walked.cast("int"))
    shown = F.when(iso, F.date_format(other, "yyyy-MM-dd")).when(month_first, F.date_format(other, "MM/dd/yyyy"))
    return F.coalesce(shown.otherwise(F.date_format(other, "dd/MM/yyyy")), match)


def _email(match: Column, key: str) -> Column:
    letters = F.translate(_digest(f"{key}/email", F.lower(match)), "0123456789", "ghijklmnop")
    return F.concat(F.left(letters, F.lit(10)), F.lit("@"), F.substring(letters, 11, 8), F.lit(".example"))


def _secret(match: Column, key: str) -> Column:
    """As many characters, in the same case; an access key keeps its four-letter prefix."""
    first = _digest(f"{key}/secret", match)
    # Blocks after the second hash the first one, not the whole of a long secret again.
    blocks = F.sequence(F.lit(3), F.greatest(F.lit(3), F.ceil(F.length(match) / 64).cast("int")))
    more = F.array_join(F.transform(blocks, lambda i: _digest(f"{key}/secret", i, first)), "")
    digest = F.concat(first, _digest(f"{key}/secret2", match), more)
    access = match.rlike("^A[KS]IA[A-Z0-9]{16}$")
    return F.when(access, F.concat(F.left(match, F.lit(4)), F.upper(F.left(digest, F.lit(16))))).otherwise(
        F.left(digest, F.length(match))
    )


def _replacement(match: Column, key: str, back: bool) -> Column:
    permuted = {"card": _card, "ssn": _ssn, "phone": _phone, "ip": _ip, "date": _date}
    result = F.when(match.contains("@"), match if back else _email(match, key))
    for kind, pattern in PATTERNS.items():
        if kind in permuted:
            result = result.when(match.rlike(f"^(?:{pattern})$"), permuted[kind](match, key, back))
    return result.otherwise(match if back else _secret(match, key))


def secret_key() -> str:
    """The key in the environment variable PSEUDONYM_KEY, or a new random one.

    Whoever has the key can undo the pseudonyms; with a random one nobody can, and
    another run gives other pseudonyms.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def pseudonymise(text: Column, key: str, back: bool = False) -> Column:
    """``text`` with its personal data replaced; everything else stays as it is.

    Numbers that look like cards but fail the check digit, and dates that don't
    exist, stay. Null gives null. ``back`` restores numbers and dates with the
    same key; e-mail addresses and credentials can't be restored, nor, in about
    one of ten cases, a card number that follows another group of four digits.
    """
    between, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.array_join(
        F.zip_with(between, found, lambda part, match: F.concat(part, F.coalesce(_replacement(match, key, back), F.lit("")))), ""
    )
    return F.when(text.rlike(HINT) & text.rlike(ANY), joined).otherwise(text)
