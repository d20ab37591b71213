"""Executor-side template extraction: replace numbers, names and units with typed placeholders.

A token's code is a hash of its case-folded text, with its type in the two lowest bits.
"""

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from pricewright.llm.tokens import DIGIT, SIGN, Tokens
from pricewright.llm.words import CodeStream

WORD, NUMBER, NAME, UNIT = range(4)
TYPE_BITS = 3

# English number words.
NUMBER_WORDS = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
    "thirteen",
    "fourteen",
    "fifteen",
    "sixteen",
    "seventeen",
    "eighteen",
    "nineteen",
    "twenty",
    "thirty",
    "forty",
    "fifty",
    "sixty",
    "seventy",
    "eighty",
    "ninety",
    "hundred",
    "thousand",
    "million",
    "billion",
    "dozen",
]
# Unit symbols for length, mass, volume, time, speed, data size and currency.
UNIT_SYMBOLS = [
    "mm",
    "cm",
    "m",
    "km",
    "ft",
    "mi",
    "mg",
    "g",
    "kg",
    "lb",
    "lbs",
    "oz",
    "ml",
    "l",
    "sec",
    "min",
    "h",
    "hr",
    "hrs",
    "mph",
    "kph",
    "kb",
    "mb",
    "gb",
    "tb",
    "usd",
    "eur",
    "gbp",
]
# Unit names, in the same order. Plurals formed by adding "s" also match.
UNIT_NAMES = [
    "millimeter",
    "millimetre",
    "centimeter",
    "centimetre",
    "meter",
    "metre",
    "kilometer",
    "kilometre",
    "inch",
    "inches",
    "foot",
    "feet",
    "yard",
    "mile",
    "gram",
    "kilogram",
    "ton",
    "tonne",
    "pound",
    "ounce",
    "milliliter",
    "millilitre",
    "liter",
    "litre",
    "gallon",
    "pint",
    "cup",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "year",
    "dollar",
    "euro",
    "cent",
    "yen",
    "percent",
    "degree",
]
# Common sentence-initial words, never treated as names even when capitalised.
SENTENCE_OPENERS = [
    "a",
    "after",
    "all",
    "an",
    "and",
    "as",
    "at",
    "but",
    "by",
    "calculate",
    "each",
    "every",
    "find",
    "for",
    "from",
    "how",
    "if",
    "in",
    "is",
    "it",
    "of",
    "on",
    "that",
    "the",
    "then",
    "there",
    "they",
    "this",
    "to",
    "we",
    "what",
    "when",
    "where",
    "which",
    "who",
    "why",
    "with",
    "you",
]
# Pronouns vary with the name they refer to, so they are all normalised to one token.
PRONOUNS = ["he", "she", "him", "her", "his", "hers", "himself", "herself"]

_SPELLING_MASK = 2**64 - 1 - TYPE_BITS


@functools.cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their corresponding token codes."""

    def hash_words(words: Iterable[str]) -> list[int]:
        return (Tokens(" ".join(words)).hashes() & _SPELLING_MASK).tolist()

    codes = {word_hash: word_hash | WORD for word_hash in hash_words(SENTENCE_OPENERS)}
    codes |= dict.fromkeys(hash_words(PRONOUNS), hash_words(["they"])[0] | WORD)
    codes |= {word_hash: word_hash | NUMBER for word_hash in hash_words(NUMBER_WORDS)}
    codes |= {
        word_hash: word_hash | UNIT
        for word_hash in hash_words([*UNIT_SYMBOLS, *UNIT_NAMES])
    }
    codes |= zip(
        hash_words(f"{name}s" for name in UNIT_NAMES),
        map(codes.get, hash_words(UNIT_NAMES)),
    )
    hashes, values = np.array(sorted(codes.items()), np.uint64).T.copy()
    return hashes, values


def token_codes(tokens: Tokens) -> np.ndarray:
    """Return each token's code. Capitalised words that are not in the lexicon are classified as names."""
    hashes, (lexicon_hashes, lexicon_codes) = (
        tokens.hashes() & _SPELLING_MASK,
        _build_lexicon(),
    )
    types = (
        NUMBER * (tokens.classes == DIGIT)
        + UNIT * (tokens.classes == SIGN)
        + NAME * tokens.capitalised()
    )
    idx = np.searchsorted(lexicon_hashes[:-1], hashes)
    return np.where(
        lexicon_hashes.take(idx) == hashes,
        lexicon_codes.take(idx),
        hashes | types.astype(np.uint64),
    )


class TextEncoding(NamedTuple):
    """Concatenated texts encoded as ``symbols`` for comparison.

    ``fillers`` holds the code of the original value at each placeholder, and 0 elsewhere.
    """

    as_template: bool
    symbols: np.ndarray
    fillers: np.ndarray
    bounds: np.ndarray


def iter_encodings(tokens: CodeStream) -> Iterator[TextEncoding]:
    """Yield the case-insensitive verbatim encoding of the texts, then their template encoding.

    In a template, adjacent tokens of the same placeholder type, such as a given name and a family
    name, are merged into a single slot.
    """
    hashes = tokens.codes & _SPELLING_MASK
    types = tokens.codes.astype(np.uint8) & TYPE_BITS
    yield TextEncoding(False, hashes, np.zeros(len(hashes), np.uint64), tokens.bounds)

    is_continuation = np.zeros(len(types) + 1, bool)
    is_continuation[1:-1] = (types[1:] == types[:-1]) & (types[1:] != WORD)
    is_continuation[tokens.bounds] = False
    starts = np.flatnonzero(~is_continuation[:-1])
    codes, types = tokens.codes[starts], types[starts]
    continuations = np.flatnonzero(is_continuation)
    np.add.at(
        codes,
        continuations - np.arange(1, len(continuations) + 1),
        hashes[continuations],
    )
    is_slot = types != WORD
    yield TextEncoding(
        True,
        np.where(is_slot, types, codes),
        codes * is_slot,
        np.searchsorted(starts, tokens.bounds),
    )
