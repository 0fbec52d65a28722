"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A keyed Feistel network permutes all values of a format, so that equal values get equal pseudonyms in
every document, different values different ones, and the holder of the key can undo them.  Only values
that pass their format's check are touched: card numbers by their check digit, network addresses and
dates by their ranges.

| kind | what is permuted | what stays |
| --- | --- | --- |
| card | all digits but the last, which is computed anew | separators, validity |
| phone | all digits after the country code | country code, separators |
| tax id | all nine digits | separators |
| account | all digits of an IBAN after its check digits, which are computed anew | country, letters, blanks |
| address | the four bytes as one number; all digits of an IPv6 address | notation |
| date | days of the 400 years from 1800 | notation |
| mail | all letters and digits before the at sign | other characters, domain |

Dates with slashes are read as month/day/year, and as day/month/year where only that gives a date.  A date has the same
pseudonym in every notation: days after the 12th stay after it, and others before, so that the result reads the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.matches import bound, replaced

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![\d.,/-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-]|[.,]\d)"
# Four characters a group; letters alone stand only in the first one, a bank's name.
ACCOUNT = r"(?<![\w-])[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?(?!\w)"
HEX = r"[\dA-Fa-f]{1,4}"
ADDRESS_6 = rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|{HEX}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:]|\.\d)"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: Groupings printed on cards.
PRINTED = [r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{13,19}"]
# What can follow an international number after a blank without being a part of it.
OTHER = rf"{DATE}|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d{{4}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}(?!\d)"
# Separated 3-3-4 numbers, international ones of 8 to 15 digits, and ten digits on end (but not seconds since 1970).
PHONE = (
    r"(?:(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
    rf"|(?<![\w+])\+[1-9](?:(?:[ .-](?!{OTHER})|[ .-]?\(|\)[ .-]?)?\d){{7,14}}(?!\w|-\d)"
    r"|(?<![\w.,+/-])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![\w-]|[.,]\d)"
    r"|(?<![\w.,+/-])(?:1?[2-9]\d{9}|0[1-9]\d{8})(?![\w/-]|[.,]\d))"
)
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
TAX_ID = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
# Without hyphens only after its name.
NAMED_TAX_ID = r"(?<=\b(?i:ssn|tin|tax id|social security number)[ :#]{1,3})\d{9}(?!\w|[.,-]\d)"
# All groups of digits in a row, as other numbers can stand beside a card's; ``card_parts`` finds the cards in them.
GROUP = r"\d++(?!\w|\.\d|-(?!\d))"
CARD = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -](?!{DATE}|{PHONE}|{TAX_ID}){GROUP})*+"
#: Any other grouping, longest first.
GROUPED = [rf"\d(?:[ -]?\d){{{n - 1}}}" for n in range(19, 12, -1)]
ISSUER = "^(?:1|2[2-7]|[3-6]|8[12]|9792)"  # first digits that card issuers have
ANY = "|".join([MAIL, DATE, ACCOUNT, ADDRESS_6, ADDRESS, NAMED_TAX_ID, PHONE, TAX_ID, CARD])

ROUNDS = 8
DAYS, DAY_PARTS = 146_097, (189, 773)  # 400 Gregorian years, and two factors of that number
FIRST_DAY = "1800-01-01"
MOST_TURNS = 60


def permuted(x: Column, y: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Permutes the pairs (x, y) with 0 <= x < sizes[0] and 0 <= y < sizes[1]: a struct (x, y)."""

    def turn(state: Column, i: Column) -> Column:
        seen = F.concat_ws(":", F.lit(key), F.lit(kind), i, sizes[0], sizes[1], state["y"])
        noise = F.conv(F.substring(F.sha2(seen, 256), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, sizes[0]).otherwise(sizes[1])
        return F.struct(state["y"].alias("x"), ((state["x"] + noise % size) % size).alias("y"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), start, turn)


def _mixed_text(symbols: Column, base: int, key: str, kind: str) -> Column:
    """Permutes texts of one length over the first ``base`` symbols of 0-9a-z (24 symbols at most)."""
    n = F.length(symbols)
    left = (n / 2).cast("int")

    def size(k: Column) -> Column:
        return F.round(F.pow(F.lit(float(base)), k)).cast("long")

    def number(part: Column) -> Column:
        return F.coalesce(F.conv(part, base, 10).cast("long"), F.lit(0).cast("long"))

    def text(value: Column, k: Column) -> Column:
        return F.when(k > 0, F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), k, F.lit("0"))).otherwise("")

    halves = F.substr(symbols, F.lit(1), left), F.substr(symbols, left + 1)
    made = permuted(number(halves[0]), number(halves[1]), (size(left), size(n - left)), key, kind)
    return bound(made, lambda m: F.concat(text(m["x"], left), text(m["y"], n - left)))


def _refilled(form: Column, symbols: Column, kind: str, skip: Column) -> Column:
    """``form`` with its characters of class ``kind``, after the first ``skip`` of them, taken from ``symbols``."""
    return bound(symbols, lambda known: _placed(form, known, kind, skip))


def _placed(form: Column, symbols: Column, kind: str, skip: Column) -> Column:
    def place(i: Column) -> Column:
        old = F.substr(form, i, F.lit(1))
        rank = F.length(F.regexp_replace(F.substr(form, F.lit(1), i), f"[^{kind}]", "")) - skip
        fresh = old.rlike(f"[{kind}]") & (rank > 0) & (rank <= F.length(symbols))
        return F.when(fresh, F.substr(symbols, rank, F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), place), "")


def _luhn_sum(digits: Column) -> Column:
    """Sum of digits with every second one, from the last but one leftwards, doubled and its digits added."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((n - i) % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def _dotted(pair: Column) -> Column:
    parts = [p.cast("int") for half in ("x", "y") for p in (F.floor(pair[half] / 256), pair[half] % 256)]
    return F.concat_ws(".", *(p.cast("string") for p in parts))


def _with_check_digit(digits: Column) -> Column:
    check = (10 - _luhn_sum(F.concat(digits, F.lit("0"))) % 10) % 10
    return F.concat(digits, check.cast("string"))


def card_parts(run: Column) -> Column:
    """Cuts groups of digits into an array in which every valid card number is one element.

    Printed groupings go first.  Only if none of them holds a valid number, others are tried.  A part of
    the run must also start like a card, since among many parts some pass the check digit by chance.
    """

    def valid(card: Column) -> Column:
        known = (card == run) | card.rlike(ISSUER)
        return (card != "") & known & (_luhn_sum(F.regexp_replace(card, "[^0-9]", "")) % 10 == 0)

    def state(parts: Column, skip: Column, cards: Column) -> Column:
        return F.struct(parts.alias("parts"), skip.cast("int").alias("skip"), cards.cast("int").alias("cards"))

    def cut(groups: Column, forms: list[str]) -> Column:
        def step(done: Column, i: Column) -> Column:
            group = F.get(groups, i)
            gap = F.regexp_extract(group, "^[ -]?", 0)
            rest = F.substr(F.array_join(F.slice(groups, i + 1, 19), ""), F.length(gap) + 1)
            found = F.filter(F.array(*(F.regexp_extract(rest, rf"^{f}(?!\d)", 0) for f in forms)), valid)

            def add(card: Column) -> Column:
                after = F.length(gap) + F.length(card) - F.length(group)
                with_card = state(F.concat(done["parts"], F.array(gap, card)), after, done["cards"] + 1)
                return F.when(card.isNull(), state(F.concat(done["parts"], F.array(group)), F.lit(0), done["cards"])).otherwise(with_card)

            inside = state(done["parts"], done["skip"] - F.length(group), done["cards"])
            return F.when(done["skip"] > 0, inside).otherwise(bound(F.get(found, F.lit(0)), add))

        start = state(F.array().cast("array<string>"), F.lit(0), F.lit(0))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step)

    def parts(groups: Column) -> Column:
        return bound(cut(groups, PRINTED), lambda c: F.when(c["cards"] > 0, c["parts"]).otherwise(cut(groups, GROUPED)["parts"]))

    return bound(F.split(run, "(?=[ -])"), parts)


def _rest_97(text: Column) -> Column:
    """The text as a number, with A to Z as 10 to 35, modulo 97."""

    def add(rest: Column, i: Column) -> Column:
        place = F.conv(F.substr(text, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(place > 9, 100).otherwise(10) + place) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)


def account(value: Column, key: str) -> Column:
    """The pseudonym of a valid IBAN, else null."""
    country, body = F.left(value, F.lit(2)), F.substr(value, F.lit(5))
    plain = F.regexp_replace(body, " ", "")
    digits = F.regexp_replace(body, "[^0-9]", "")

    def checked(new: Column) -> Column:
        check = 98 - _rest_97(F.concat(F.regexp_replace(new, " ", ""), country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)

    valid = _rest_97(F.concat(plain, F.left(value, F.lit(4)))) == 1
    return F.when(valid, bound(_refilled(body, _mixed_text(digits, 10, key, "account"), "0-9", F.lit(0)), checked))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, or the value itself if it passes no check."""
    digits, none = F.regexp_replace(value, "[^0-9]", ""), F.lit(0)
    n = F.length(digits)
    country = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(n - 10)
    phone = bound(country, lambda c: _refilled(value, _mixed_text(F.substr(digits, c + 1), 10, key, "phone"), "0-9", c))
    tax_id = _refilled(value, _mixed_text(digits, 10, key, "tax id"), "0-9", none)
    body = _mixed_text(F.substr(digits, F.lit(1), n - 1), 10, key, "card")
    card = _refilled(value, bound(body, _with_check_digit), "0-9", none)

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    pair = [F.element_at(octets, i) * 256 + F.element_at(octets, i + 1) for i in (1, 3)]
    moved = permuted(pair[0], pair[1], (F.lit(65536), F.lit(65536)), key, "address")
    address = F.when(F.forall(octets, lambda o: o < 256), bound(moved, _dotted))

    def on(day: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    def other_day(day: Column) -> Column:
        a, b = DAY_PARTS
        moved = permuted(F.floor(day / b), day % b, (F.lit(a), F.lit(b)), key, "date")
        return bound(moved, lambda m: (m["x"] * b + m["y"]).cast("int"))

    def date(notation: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(notation)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        turns = F.array(*(F.lit(i) for i in range(MOST_TURNS)))

        def late(d: Column) -> Column:
            return F.dayofmonth(on(d)) > 12

        def moved(day: Column) -> Column:
            # Moves on until the day is on the same side of the 12th again.
            made = bound(late(day), lambda side: F.aggregate(turns, other_day(day), lambda d, _: F.when(late(d) == side, d).otherwise(other_day(d))))
            return F.when((day >= 0) & (day < DAYS), F.date_format(on(made), notation))

        return bound(day, moved)

    dates = F.coalesce(*(F.when(value.rlike(f), date(n)) for f, n in DATES))
    name = F.lower(F.regexp_replace(F.substring_index(value, "@", 1), "[^A-Za-z0-9]", ""))

    def mixed_name(name: Column) -> Column:
        """Pieces of near-equal length, none longer than can be permuted at once."""
        pieces = F.greatest(F.ceil(F.length(name) / 20), F.lit(1))
        width = F.ceil(F.length(name) / pieces).cast("int")
        every = F.transform(
            F.sequence(F.lit(0), pieces.cast("int") - 1),
            lambda i: bound(F.substr(name, i * width + 1, width), lambda piece: _mixed_text(piece, 36, key, "mail")),
        )
        return F.array_join(every, "")

    local = _refilled(F.substring_index(value, "@", 1), bound(name, mixed_name), "A-Za-z0-9", none)
    mail = F.concat(local, F.lit("@"), F.substring_index(value, "@", -1))

    places = F.regexp_replace(F.lower(value), "[^0-9a-f]", "")
    # At most 32 digits, permuted in pieces of 12.
    mixed = F.transform(F.sequence(F.lit(0), F.floor((F.length(places) - 1) / 12).cast("int")), lambda i: _mixed_text(F.substr(places, i * 12 + 1, F.lit(12)), 16, key, "address"))
    address_6 = _refilled(value, F.array_join(mixed, ""), "0-9A-Fa-f", none)

    new = (
        F.when(value.contains("@"), mail)
        .when(value.rlike(f"^(?:{ACCOUNT})$"), account(value, key))
        .when(value.contains(":"), address_6)
        .when(value.rlike(f"^(?:{DATE})$"), dates)
        .when(value.rlike(f"^(?:{ADDRESS})$"), address)
        .when(value.rlike(f"^(?:{PHONE})$"), phone)
        .when(value.rlike(rf"^(?:{TAX_ID}|\d{{9}})$"), tax_id)
        .when((n >= 13) & (n <= 19) & (_luhn_sum(digits) % 10 == 0), card)
    )
    return F.coalesce(new, value)


DATES = [(r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{2}\.", "dd.MM.yyyy"), (r"^\d{2}/", "MM/dd/yyyy"), (r"^\d{2}/", "dd/MM/yyyy")]


def pseudonymise(df: DataFrame, text: str, key: str) -> DataFrame:
    """Replaces personal values in ``text`` and adds ``n_pseudonyms``, how many were replaced.

    No other character changes.  Null texts stay null with a count of 0; rows, their number and other
    columns stay as they are, except that a column ``n_pseudonyms`` is replaced.  The work is a
    projection: nothing is shuffled, and documents without digits or at signs are only scanned.
    """
    whole = F.col(text)
    values = F.when(whole.rlike("[0-9@]"), F.regexp_extract_all(whole, F.lit(ANY), F.lit(0)))
    run = r"^\d(?:[ -]?\d){12}"
    parts = F.transform(values, lambda v: F.when(v.rlike(run), card_parts(v)).otherwise(F.array(v)))
    marked = df.withColumn("__values", parts)
    new = F.transform("__values", lambda part: F.transform(part, lambda v: pseudonym(v, key)))
    marked = marked.withColumn("__new", F.when(F.size("__values") > 0, new))
    pairs = F.zip_with(F.flatten("__values"), F.flatten("__new"), lambda a, b: a != b)
    joined = F.transform("__new", lambda part: F.array_join(part, ""))
    return marked.withColumns(
        {
            text: F.when(F.col("__new").isNotNull(), replaced(whole, ANY, joined)).otherwise(whole),
            "n_pseudonyms": F.when(F.col("__new").isNotNull(), F.size(F.filter(pairs, lambda x: x))).otherwise(0),
        }
    ).drop("__values", "__new")
