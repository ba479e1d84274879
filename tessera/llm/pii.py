"""Format-preserving pseudonyms for personal data, as plain column expressions.

Validated values (payment cards, phone numbers, network addresses, e-mail addresses, dates) are
replaced by other valid values of the same format. The replacement is a keyed Feistel
permutation: equal values get equal pseudonyms in every document, different values stay
different, and whoever holds the key can invert it.
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
ADDRESS = r"(?<!\d)(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
DATE = (r"(?<![\d/])(?<!\d[.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4})"
        r"(?![\d/]|[.-]\d)")
CARD = (r"(?<!\d)(?<!\d[.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})"
        r"(?!\d)")
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)"
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, CARD, PHONE])
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
ROUNDS = 8
#: Month and day of the dates that can only be read month first, without the leap day.
MONTH_FIRST = [f"{month:02d}{day}" for month in range(1, 13) for day in range(13, monthrange(2001, month)[1] + 1)]


def _keyed_hash(key: str, number: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), half.cast("string")), 512)


def _feistel(halves: Column, turn, join) -> Column:
    """An even number of rounds, each of which changes one half by the other and swaps them."""
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), halves, lambda state, number: F.struct(
        state["b"].alias("a"), turn(state["a"], number, state["b"]).alias("b")), join)


def permute_characters(value: Column, key: str) -> Column:
    """Permute letters and digits within their alphabets; other characters stay in place."""
    def turn(half: Column, number: Column, other: Column) -> Column:
        digest = _keyed_hash(key, number, other)

        def shift(character: Column, at: Column) -> Column:
            step = F.conv(F.substring(digest, at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            result = character
            for alphabet in ALPHABETS:
                place = F.instr(F.lit(alphabet), character)
                result = F.when(place > 0, F.substring(
                    F.lit(alphabet), (place - 1 + step) % len(alphabet) + 1, F.lit(1))).otherwise(result)
            return result
        return F.array_join(F.transform(F.split(half, ""), shift), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                      F.substring(value, middle + 1, F.length(value)).alias("b"))
    return _feistel(halves, turn, lambda state: F.concat(state["a"], state["b"]))


def permute_pair(high: Column, low: Column, high_size: int | Column, low_size: int, key: str, join) -> Column:
    """Permute the pairs of numbers below ``high_size`` and ``low_size``; ``join`` takes the new pair."""
    def turn(half: Column, number: Column, other: Column) -> Column:
        step = F.conv(F.substring(_keyed_hash(key, number, other), 1, 12), 16, 10).cast("long")
        return (half + step) % F.when(number % 2 == 0, high_size).otherwise(low_size)
    halves = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return _feistel(halves, turn, lambda state: join(state["a"], state["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _fill(form: Column, digits: Column) -> Column:
    """Put ``digits`` in the places that hold digits in ``form``."""
    return F.aggregate(F.split(form, ""), F.lit(""), lambda done, character: F.concat(
        done, F.when(character.rlike(r"\d"), F.substring(digits, F.length(_digits(done)) + 1, F.lit(1)))
        .otherwise(character)))


def _card(value: Column, key: str) -> Column:
    """Another number with a correct check digit; numbers whose own check digit is wrong are no cards."""
    digits = _digits(value)
    body = permute_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    valid = F.filter(F.array(*[F.lit(digit) for digit in ALPHABETS[0]]),
                     lambda check: F.call_function("luhn_check", F.concat(body, check)))
    return F.when(F.call_function("luhn_check", digits), _fill(value, F.concat(body, valid[0]))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Another subscriber number behind the same country code."""
    digits = _digits(value)
    country = F.length(digits) - 10
    return _fill(value, F.concat(F.substring(digits, F.lit(1), country),
                                 permute_characters(F.substring(digits, country + 1, F.lit(10)), key)))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address; a part above 255 makes the value no address."""
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    pseudonym = permute_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key,
                             lambda high, low: F.concat_ws(".", *[
                                 part.cast("int").cast("string") for half in (high, low)
                                 for part in (F.floor(half / 256), half % 256)]))
    return F.when(F.array_max(parts) < 256, pseudonym).otherwise(value)


def _month_first_date(value: Column, key: str) -> Column:
    """Another day of the same century that can only be read month first; a leap day stays one."""
    digits = _digits(value)
    year = F.substring(digits, F.lit(5), F.lit(4)).cast("int")
    days = F.array(*map(F.lit, MONTH_FIRST))

    def moved(day: Column, number: Column) -> Column:
        return _fill(value, F.concat(day, F.substring(digits, F.lit(5), F.lit(2)), F.lpad(number.cast("string"), 2, "0")))

    # A century has 25 leap years if its first year is one, else 24.
    first = F.when((year - year % 100) % 400 == 0, 0).otherwise(1)
    leap_day = permute_pair(F.floor(year % 100 / 4) - first, F.lit(0), 25 - first, 1, key,
                            lambda high, low: moved(F.lit("0229"), (high + first) * 4))
    other_day = permute_pair(F.array_position(days, F.substring(digits, F.lit(1), F.lit(4))) - 1, year % 100,
                             len(MONTH_FIRST), 100, key, lambda high, low: moved(F.get(days, high.cast("int")), low))
    return (F.when(F.try_to_timestamp(digits, F.lit("MMddyyyy")).isNull(), value)
            .when(digits.startswith("0229"), leap_day).otherwise(other_day))


def _date(value: Column, key: str) -> Column:
    """Another day of the same century; a day that the calendar lacks makes the value no date.

    Dates that end in the year are read day first, or month first if that is the only way.
    """
    day_first = value.rlike(r"^\d\d\D")
    digits = _digits(value)
    day = F.when(day_first, F.try_to_timestamp(digits, F.lit("ddMMyyyy"))).otherwise(
        F.try_to_timestamp(digits, F.lit("yyyyMMdd"))).cast("date")
    start = F.make_date(F.floor(F.year(day) / 100).cast("int") * 100, F.lit(1), F.lit(1))
    number = F.datediff(day, start)

    def moved(days: Column) -> Column:
        other = F.date_add(start, days.cast("int"))
        return _fill(value, F.when(day_first, F.date_format(other, "ddMMyyyy")).otherwise(
            F.date_format(other, "yyyyMMdd")))

    # A century has 36525 = 75 * 487 days if its first year is a leap year, else 36524 = 92 * 397.
    long_century = permute_pair(F.floor(number / 487), number % 487, 75, 487, key,
                                lambda high, low: moved(high * 487 + low))
    short_century = permute_pair(F.floor(number / 397), number % 397, 92, 397, key,
                                 lambda high, low: moved(high * 397 + low))
    return F.when(day.isNull(), F.when(day_first, _month_first_date(value, key)).otherwise(value)).when(
        F.year(start) % 400 == 0, long_century).otherwise(short_century)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one value found by ``PERSONAL``; the value itself if it fails validation."""
    return (F.when(value.contains("@"), F.concat(
                permute_characters(F.regexp_replace(value, r"\.[^.]*$", ""), key),
                F.regexp_extract(value, r"\.[^.]*$", 0)))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
            .otherwise(_phone(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced; all columns, rows and other text stay.

    The whole text is searched. A null text stays null. Values that fail their check (card
    numbers with a wrong check digit, impossible dates or addresses) are left as they are. The
    number of characters can change only by network addresses, whose parts have one to three digits.
    """
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    replaced = F.array_join(F.zip_with(
        F.split(text, PERSONAL, -1), F.transform(values, lambda value: pseudonym(value, key)),
        lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    # Every personal value has a digit or an @, which most texts lack and which is quick to see.
    return docs.withColumn("text", F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), replaced).otherwise(text))
