"""Drawing made-up values that look like real ones, from a secret key, in built-ins only.

All values here are canonical: in lower case and without grouping.
"""

import hashlib
import hmac
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    greatest,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from pricewright.llm.entities import NamePools

# After so many collisions a value's format counts as crowded, and its length is allowed to differ.
FORMAT_PRESERVING_ATTEMPTS = 6

Alphabets = Sequence[tuple[str, str]]

# Classes of characters, and what replaces each. Vowels stay vowels, so that names can be spoken.
_DIGITS: Alphabets = [(r"\d", "0123456789")]
_HEXADECIMAL: Alphabets = [*_DIGITS, ("[a-f]", "abcdef")]
_LETTERS: Alphabets = [
    *_DIGITS,
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αάεέηήιίοόυύωώ]", "αειου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկմնպսվտր"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
]
# Endings of family names that show gender; they are kept.
_GENDERED_ENDING = "(?<=..)(?:ова?|ева?|ина?|ский|ская|ος|ου|ης|ας|ski|ska|ová|ova|ov)$"
# Endings that make a made-up given name read as female or male, by script and gender.
_GIVEN_ENDINGS = {
    ("Latin", "female"): "ia",
    ("Latin", "male"): "us",
    ("Cyrillic", "female"): "ия",
    ("Cyrillic", "male"): "ий",
    ("Greek", "female"): "ια",
    ("Greek", "male"): "ος",
    ("Armenian", "female"): "նե",
    ("Armenian", "male"): "են",
}


def build_given_name_mapping(secret: bytes, given_names: NamePools) -> dict[str, str]:
    """Each given name's successor in a keyed cycle through the names of its script and gender."""
    successors = {}
    for pool in given_names.values():
        names = {name.lower() for name in pool}
        if len(names) < 2 or names & successors.keys():
            raise ValueError(
                "Each pool needs two names or more, and no name may be in two pools."
            )
        cycle = sorted(
            names, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return successors


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """HMAC-SHA256 (RFC 2104) of a text, in hexadecimal."""
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def draw_surrogate(
    kind: Column, value: Column, gender: Column, digest: Column, attempt: Column
) -> Column:
    """A value of the same kind, script and format, drawn from ``digest``.

    Cards keep their network digit and pass the Luhn check, account numbers keep their country and
    get valid check digits, and e-mail addresses keep their top-level domain. A name that has a
    ``gender`` gets an ending which shows it.
    """
    extra = greatest(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, lit(0))

    def redrawn(part: Column, alphabets: Alphabets) -> Column:
        longer = concat(part, repeat(substring(part, -1, 1), extra))
        return _substitute_characters(longer, digest, alphabets)

    def keeping_end(ending: str) -> Column:
        return concat(
            redrawn(regexp_replace(value, ending, ""), _LETTERS),
            regexp_extract(value, ending, 0),
        )

    card = concat(
        substring(value, 1, 1),
        redrawn(substring(value, 2, F.length(value) - 2), _DIGITS),
    )
    endings = [
        when(value.rlike(rf"^\p{{Is{script}}}") & (gender == shown), ending)
        for (script, shown), ending in _GIVEN_ENDINGS.items()
    ]
    given = concat(
        redrawn(left(value, greatest(F.length(value) - 2, lit(1))), _LETTERS),
        coalesce(*endings),
    )
    return (
        when(kind == "email", keeping_end(r"\.[^.]+$"))
        .when(kind == "name", coalesce(given, keeping_end(_GENDERED_ENDING)))
        .when(kind == "card", concat(card, _luhn_check_digit(card)))
        .when(
            kind == "iban",
            _build_iban(
                substring(value, 1, 2), redrawn(substr(value, lit(5)), _LETTERS)
            ),
        )
        .when(kind == "ipv4", _generate_ipv4_address(value, digest, extra > 0))
        .when(value.rlike(r"^[a-f\d]+$"), redrawn(value, _HEXADECIMAL))
        .otherwise(redrawn(value, _LETTERS))
    )


def _substitute_characters(
    value: Column, digest: Column, alphabets: Alphabets
) -> Column:
    def replacement(character: Column, position: Column) -> Column:
        draw = xxhash64(digest, position)
        drawn = [
            when(
                character.rlike(members),
                substring(lit(letters), pmod(draw, len(letters)) + 1, 1),
            )
            for members, letters in alphabets
        ]
        return coalesce(*drawn, character)

    return array_join(transform(split(value, ""), replacement), "")


def _luhn_check_digit(digits: Column) -> Column:
    def weighted(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), weighted)
    return pmod(aggregate(terms, lit(0), lambda total, term: total - term), 10).cast(
        "string"
    )


def _build_iban(country: Column, account: Column) -> Column:
    def remainder(so_far: Column, character: Column) -> Column:
        return concat(so_far.cast("string"), conv(character, 36, 10)).cast("int") % 97

    check = 98 - aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), remainder
    )
    return concat(country, lpad(check.cast("string"), 2, "0"), account)


def _generate_ipv4_address(value: Column, digest: Column, any_length: Column) -> Column:
    def octet(old: Column, position: Column) -> Column:
        length = when(any_length, 0).otherwise(F.length(old))
        lowest = lit([1, 0, 10, 100])[length]
        choices = lit([254, 10, 90, 155])[length]
        return (lowest + pmod(xxhash64(digest, position), choices)).cast("string")

    return array_join(transform(split(value, r"\."), octet), ".")
