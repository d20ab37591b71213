"""Vectorized, executor-side tokenization of text in any script into words, numbers and symbols.

Characters are classified by table lookup and tokens are hashed from prefix sums, so no Python code
runs per word and the cost is independent of vocabulary size.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex

from pricewright.llm.words import ODD_MULTIPLIER, CodeStream, mix_bits

OTHER, LETTER, CAPITAL, DIGIT, JOINER, SIGN, UNSPACED = range(7)
# Regex character set for each class; later classes take precedence.
_CLASS_PATTERNS = {
    LETTER: r"\p{L}\p{M}",
    CAPITAL: r"\p{Lu}\p{Lt}",
    DIGIT: r"\d",
    JOINER: ".,/:",
    SIGN: r"\p{Sc}%°",
    UNSPACED: r"\p{Han}\p{Hiragana}\p{Katakana}",
}
# The lookup tables end at this ideograph; higher code points are clipped to it.
_LAST_CHARACTER = 0x20000
# Approximate chunk length for scanning text, small enough to fit in the CPU cache.
_CHUNK_CHARACTERS = 2**16
_SPACE = regex.compile(r"\s")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


@functools.cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's character class and case-folding offset."""
    alphabet = "".join(map(chr, range(_LAST_CHARACTER + 1)))
    classes = np.zeros(len(alphabet), np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(f"[{pattern}]+", alphabet):
            classes[match.start() : match.end()] = class_id
    casefolded = "".join([character.casefold()[0] for character in alphabet])
    return classes, _code_points(casefolded) - _code_points(alphabet)


class Tokens:
    """The tokens in a text chunk, stored as parallel ``starts``, ``ends`` and ``classes`` arrays.

    A token is a run of letters, a number such as 1,250.5, a symbol adjacent to a digit, or a single
    character from a script written without spaces.
    """

    def __init__(self, text: str):
        code_points, (class_table, casefold_table) = (
            _code_points(f" {text} "),
            _build_character_tables(),
        )
        self._each = class_table.take(code_points, mode="clip")
        classes = self._each.copy()
        is_digit = self._each == DIGIT
        unpadded = classes[1:-1]
        after_digit = is_digit[:-2]
        before_digit = is_digit[2:]
        unpadded[unpadded == CAPITAL] = LETTER
        unpadded[(unpadded == JOINER) & after_digit & before_digit] = DIGIT
        unpadded[
            (unpadded == JOINER) | (unpadded == SIGN) & ~(after_digit | before_digit)
        ] = OTHER
        boundaries = np.flatnonzero(
            (classes[1:] != classes[:-1]) | (classes[1:] == UNSPACED)
        )
        start_indices = np.flatnonzero(classes.take(boundaries + 1))
        self.starts = boundaries.take(start_indices)
        self.ends = boundaries.take(start_indices + 1)
        self.classes = classes.take(self.starts + 1)

        powers, self._inverse_powers = _hash_powers(len(code_points).bit_length())
        casefolded = (
            code_points + casefold_table.take(code_points, mode="clip")
        ).astype(np.uint64)
        self._sums = np.cumsum(casefolded * powers[: len(code_points)])

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Hash each case-folded token, optionally truncated to ``max_length`` characters."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        sums = self._sums.take(ends) - self._sums.take(self.starts)
        return mix_bits(mix_bits(sums * self._inverse_powers.take(self.starts)))

    def capitalised(self) -> np.ndarray:
        """Return a mask of tokens that start with an uppercase letter followed by a lowercase one."""
        return (self._each.take(self.starts + 1) == CAPITAL) & (
            self._each.take(self.starts + 2) == LETTER
        )


@functools.lru_cache(maxsize=4)
def _hash_powers(length_bits: int) -> list[np.ndarray]:
    bases = (ODD_MULTIPLIER, pow(ODD_MULTIPLIER, -1, 2**64))
    return [np.cumprod(np.full(2**length_bits, base, np.uint64)) for base in bases]


def token_stream(
    texts: pa.Array, encoder: Callable[[Tokens], np.ndarray]
) -> CodeStream:
    """Tokenize each text in full and encode its tokens with ``encoder``. Null text yields no tokens."""
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    codes, starts = [], []
    for offset, chunk in _iter_text_chunks("\n".join(decoded)):
        tokens = Tokens(chunk)
        codes.append(encoder(tokens))
        starts.append(tokens.starts + offset)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded)])
    return CodeStream(
        np.concatenate(codes), np.searchsorted(np.concatenate(starts), text_starts)
    )


def _iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    while space := _SPACE.search(text, start + _CHUNK_CHARACTERS):
        yield start, text[start : space.start()]
        start = space.start()
    yield start, text[start:]
