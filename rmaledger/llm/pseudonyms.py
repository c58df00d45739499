"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: card numbers keep
a valid check digit, dates stay dates, IP addresses stay IP addresses.  Equal
values get equal pseudonyms in all documents, however they are punctuated.
The letters of e-mail names and secret keys come from a keyed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"
_DATE = r"(?:[12]\d{3}(?:-\d\d-|/\d\d/)\d\d|\d\d(?:\.\d\d\.|/\d\d/)[12]\d{3})(?!(?!T\d)\w)"
_TIME = r"\d{1,2}:\d\d(?::\d\d)?(?:[.,]\d+)?(?![\w:])"
# Groups of four, perhaps with one more number beside them, groups of 4, 6 and 4 or 5, or no groups.
_CARD = (r"(?:(?:\d{4}[ .:/-]){3}\d{4}(?:[ .:/-]\d{3,4}(?![ .:/-]?\d))?"
         r"|\d{4}[ .:/-]\d{6}[ .:/-]\d{4,5}|\d{13,19})(?!\w)")
_PHONE = r"(?:(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4})(?!\w)"
_PERSON = r"(?:\d{3}-\d\d-|\d{3} \d\d )\d{4}(?!\w)"
# What payment cards begin with; years and most other numbers in groups of four don't.
_ISSUER = r"(?:[3-6]|2[2-7])"
# Values with a format of their own; a run of digits ends before them.
_OWN = rf"(?<![\w.])(?:{_ADDRESS}|{_DATE}|{_TIME}|{_CARD}|{_PHONE}|{_PERSON})"
_NEXT = rf"(?:[ .-](?!{_OWN}))?\d"

# E-mail addresses, access keys, long hexadecimal secrets, phone numbers with a country code, values with a format of
# their own, and other runs of digits with common separators.
PATTERN = (r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
           r"|\bAKIA[0-9A-Z]{16}\b|\b(?=[a-f]*[0-9])[0-9a-f]{32,}+\b"
           rf"|(?<![\w.])\+\d{{1,3}}[ .-]?(?:{_PHONE}|\d(?:[ .-]\d\d){{4}}(?!\w)|\(\d{{1,4}}\)(?:{_NEXT}){{5,8}}(?!\w)|(?:{_NEXT}){{6,12}}(?!\w))"
           rf"|{_OWN}"
           rf"|(?<![\w.])(?:\(\d{{2,4}}\)[ .-]?)?\d++(?!\w)(?:[ .:/-](?!{_OWN})\d++(?!\w))*+")


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str, rounds: int = 8) -> Column:
    """A keyed permutation of the pairs with left < lefts and right < rights, as struct (left, right)."""
    def other(half: Column, step: Column) -> Column:
        return F.conv(F.substring(_digest(key, lefts, rights, step, half), 1, 14), 16, 10).cast("long")

    def turn(pair: Column, step: Column) -> Column:
        odd = step % 2 == 1
        return F.struct(F.when(odd, F.pmod(pair["left"] + other(pair["right"], step), lefts)).otherwise(pair["left"]).alias("left"),
                        F.when(~odd, F.pmod(pair["right"] + other(pair["left"], step), rights)).otherwise(pair["right"]).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)),
                       F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 30 digits permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = (F.length(digits) - half).cast("int")
    moved = permute(digits.substr(F.lit(1), half), digits.substr(half + 1, rest),
                    F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"), key)
    return F.concat(F.lpad(moved["left"].cast("string"), half, F.lit("0")), F.lpad(moved["right"].cast("string"), rest, F.lit("0")))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; valid ones give a multiple of 10."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, digit).otherwise(F.floor(digit / 5).cast("int") + digit * 2 % 10)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(digits: Column, key: str) -> Column:
    """A card number permuted before its check digit, which follows from the rest."""
    body = permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key)
    return F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def _laid_out(digits: Column, like: Column) -> Column:
    """`digits` with the separators of `like`."""
    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(state["text"], F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)).alias("text"),
                        (state["next"] + is_digit.cast("int")).alias("next"))
    return F.aggregate(F.split(like, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put)["text"]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERN.

    Only numbers with the format of a card, phone, personal number, date or
    address change.  Years, scores, prices and book numbers stay."""
    digits = F.regexp_replace(value, r"\D", "")
    length = F.length(digits)
    letters = F.translate(_digest(key, F.lower(value)), "0123456789abcdef", "abcdefghijklmnop")
    name = F.regexp_extract(value, r"^([^@]+)@", 1)
    # All days of 400 years: 5,411 times 27.
    day = F.coalesce(*(F.try_to_timestamp(value, F.lit(f)).cast("date") for f in ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd/MM/yyyy")))
    count = F.datediff(day, F.lit("1800-01-01").cast("date"))
    moved = permute(F.floor(count / 27), count % 27, F.lit(5411), F.lit(27), key)
    new_day = F.date_add(F.lit("1800-01-01").cast("date"), (moved["left"] * 27 + moved["right"]).cast("int"))
    parts = F.transform(F.split(value, r"\."), lambda p: p.try_cast("int"))
    address = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key)
    octets = F.concat_ws(".", *(x.cast("string") for half in ("left", "right") for x in (F.floor(address[half] / 256), address[half] % 256)))
    date_like = value.rlike(r"^(?:[12]\d{3}([-/])\d\d\1\d\d|\d\d([./])\d\d\2[12]\d{3})$")
    beside = value.rlike(r"^(?:\d{4}[ .:/-]){4}\d{3,4}$")
    first, last = digits.substr(1, 16), digits.substr(5, 16)

    def valid(card: Column) -> Column:
        return F.pmod(luhn_sum(card), F.lit(10)) == 0

    # A number without separators may be any card's, unless it is a book number.
    card_like = value.rlike(r"^(?!97[89]\d{10}$)\d{13,19}$") | value.rlike(f"^(?={_ISSUER}){_CARD}$")
    phone_like = value.startswith("+") | value.rlike(rf"^(?:{_PHONE}|\(0\d{{1,3}}\)[ .-]?\d[\d .-]+)$")

    return (F.when(value.contains("@"), F.concat(F.substring(letters, F.lit(1), F.least(F.length(name), F.lit(24))), F.lit("@"),
                                                 F.substring_index(value, "@", -1)))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))))
            .when(value.rlike("^(?=.*[a-f])[0-9a-f]{32,}$") | (value.rlike("^[0-9]{32,}$")), F.substring(
                F.repeat(_digest(key, value), F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value)))
            .when(value.rlike(f"^{_ADDRESS}$"), octets)
            .when(date_like, F.when(count.between(0, 146096), F.when(value.rlike("^[0-9]{4}-"), F.date_format(new_day, "yyyy-MM-dd"))
                  .when(value.rlike("^[0-9]{4}/"), F.date_format(new_day, "yyyy/MM/dd"))
                  .when(value.contains("."), F.date_format(new_day, "dd.MM.yyyy")).otherwise(F.date_format(new_day, "dd/MM/yyyy"))).otherwise(value))
            .when(value.rlike(f"^{_TIME}$"), value)
            .when(card_like & length.between(13, 19) & valid(digits), _laid_out(_card(digits, key), value))
            # A card of 16 digits before or after a shorter number.
            .when(beside & first.rlike(f"^{_ISSUER}") & valid(first), F.concat(_laid_out(_card(first, key), value.substr(1, 19)), value.substr(F.lit(20), F.length(value))))
            .when(beside & last.rlike(f"^{_ISSUER}") & valid(last), F.concat(value.substr(1, 5), _laid_out(_card(last, key), value.substr(F.lit(6), F.length(value)))))
            .when(length.between(9, 15) & phone_like,
                  # The last ten digits are the subscriber's; a country code stays.
                  _laid_out(F.concat(F.substring(digits, F.lit(1), F.greatest(length - 10, F.lit(0))),
                                     permute_digits(F.when(length > 10, F.substring(digits, length - 9, F.lit(10))).otherwise(digits), key)), value))
            .when(value.rlike(f"^{_PERSON}$"), _laid_out(permute_digits(digits, key), value))
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with personal values in `text_col` replaced, and `n_replaced` added (a clashing column is replaced).

    `key` is the secret that selects the permutation.  Null texts stay null
    with nothing replaced.
    """
    # Every match has one of these, and few texts do.
    worth = F.col(text_col).rlike("[0-9@]|AKIA")
    found = docs.withColumn("_found", F.when(worth, F.regexp_extract_all(text_col, F.lit(PATTERN), F.lit(0))))
    found = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    pieces = F.zip_with(F.split(text_col, PATTERN, -1), "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.aggregate(F.arrays_zip(F.col("_found").alias("a"), F.col("_new").alias("b")), F.lit(0),
                          lambda n, v: n + (v["a"] != v["b"]).cast("int"))
    return (found.withColumn("n_replaced", F.coalesce(changed, F.lit(0)))
            .withColumn(text_col, F.when(F.col("n_replaced") > 0, F.array_join(pieces, "")).otherwise(F.col(text_col)))
            .drop("_found", "_new"))
