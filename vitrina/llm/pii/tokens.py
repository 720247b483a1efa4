"""Vectorised tokenisation of texts into alphanumeric runs and single symbols, in flat arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from vitrina.llm.tasks import hash_ranges

MAX_TOKENS = 16
# Token class of a newline. Texts are separated by more newlines than any feature window spans.
BREAK = 0

_TEXT_SEPARATOR = "\n" * (MAX_TOKENS + 8)
# Character class bit flags. Non-newline whitespace is 0; _LOWER and above are word characters.
_NEWLINE, _MARK, _LOWER, _UPPER, _DIGIT, _OTHER = (1 << bit for bit in range(6))
# Token classes for words. A symbol's token class is its ASCII code, or 127 if it is not ASCII.
_SMALL, _CAPITALISED, _INITIAL, _CAPITALS, _CAMEL, _NUMBER, _CODE, _UNCASED = range(
    128, 136
)


class Tokens:
    """Token offsets (``starts`` and ``ends``) in the concatenated texts, with per-token features.

    ``hashes`` are case-insensitive word hashes. ``outlines`` are coarse token classes, such as
    numeric, and ``shapes`` refine them with details such as the digit count. ``joints`` combine the
    token class with whether the token directly follows the previous one, without whitespace.
    """

    def __init__(self, texts: Sequence[str]):
        encoded = _TEXT_SEPARATOR.join(["", *texts, ""]).encode(
            "utf-32-le", "surrogatepass"
        )
        code_points = np.frombuffer(encoded, np.int32)
        self.text_starts = len(_TEXT_SEPARATOR) + np.cumsum(
            [0, *(len(text) + len(_TEXT_SEPARATOR) for text in texts)]
        )
        classes, lowercase = (
            table[code_points]
            for table in _build_character_tables(int(code_points.max()))
        )
        continues_word = np.pad(np.minimum(classes[1:], classes[:-1]) >= _LOWER, 1)
        self.starts = np.flatnonzero((classes > 0) & ~continues_word[:-1])
        self.ends = np.flatnonzero((classes > 0) & ~continues_word[1:]) + 1
        self.hashes = hash_ranges(lowercase, self.starts, self.ends)

        self._digit_places = np.flatnonzero(classes == _DIGIT)
        self.outlines = self._outlines(code_points, classes)
        self.shapes = self.outlines + 256 * self._details(code_points, classes)
        is_adjacent = (self.starts[1:] == self.ends[:-1]) & (
            self.outlines[:-1] * self.outlines[1:] > 0
        )
        self.joints = 2 * self.outlines + np.append(False, is_adjacent)

        # Luhn prefix sums for spans ending after an even and after an odd number of digits.
        digits = code_points[self._digit_places] - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        is_odd = np.arange(len(digits)) % 2
        weighted_digits = [
            np.where(is_odd == parity, doubled, digits) for parity in (0, 1)
        ]
        self._luhn = np.pad(np.cumsum(weighted_digits, axis=1), ((0, 0), (1, 0)))

    @property
    def inner(self) -> range:
        """The range of token indices, excluding leading and trailing padding."""
        return range(len(_TEXT_SEPARATOR), len(self.starts) - len(_TEXT_SEPARATOR))

    def digits(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token span's digit count and whether its digits pass the Luhn check."""
        start, stop = np.searchsorted(
            self._digit_places, [self.starts[first], self.ends[last]]
        )
        checksum = self._luhn[stop % 2, stop] - self._luhn[stop % 2, start]
        return stop - start, checksum % 10 == 0

    def _outlines(self, code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
        tail_classes = classes.copy()
        tail_classes[self.starts] = 0
        first = classes[self.starts]
        rest = np.bitwise_or.reduceat(tail_classes, self.starts)
        outlines = _WORD_SHAPES[first, rest]
        return np.where(
            first == _MARK, code_points[self.starts].clip(1, 127), outlines
        ).astype(np.int64)

    def _details(self, code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Encode length and range for numbers, and length, first class and digit runs for codes."""
        details = np.zeros(len(self.starts), np.int64)
        numeric_indices = np.flatnonzero(self.outlines == _NUMBER)
        start = self.starts[numeric_indices]
        length = self.ends[numeric_indices] - self.starts[numeric_indices]
        prefix = (code_points[start[:, None] + np.arange(3)] - ord("0")) @ [100, 10, 1]
        is_year = (length == 4) & (prefix >= 190) & (prefix < 204)
        range_flag = is_year | (length == 3) & (prefix > 255)
        details[numeric_indices] = (
            4 * np.minimum(length, 20)
            + 2 * range_flag
            + (code_points[start] == ord("0"))
        )

        alnum_indices = np.flatnonzero(self.outlines == _CODE)
        start = self.starts[alnum_indices]
        end = self.ends[alnum_indices]
        run_starts = self._digit_places[classes[self._digit_places - 1] != _DIGIT]
        n_runs = np.searchsorted(run_starts, end) - np.searchsorted(run_starts, start)
        length_bucket = np.minimum((end - start) // 4, 10)
        details[alnum_indices] = (
            256 * length_bucket + 64 * np.minimum(n_runs, 3) + classes[start]
        )
        return details


def _build_character_tables(max_code_point: int) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables up to ``max_code_point``, inclusive."""
    code_points = np.arange(max_code_point + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    masks = {
        _NEWLINE: code_points == ord("\n"),
        0: np.strings.isspace(characters),
        _DIGIT: (code_points >= ord("0")) & (code_points <= ord("9")),
        _LOWER: np.strings.islower(characters),
        _UPPER: np.strings.isupper(characters),
        _OTHER: np.strings.isalnum(characters) | (code_points == ord("_")),
    }
    lowercase = code_points.copy()
    lowercase[masks[_UPPER]] = [
        ord(char.lower()[0]) for char in characters[masks[_UPPER]]
    ]
    return (
        np.select(list(masks.values()), list(masks), _MARK).astype(np.uint8),
        lowercase,
    )


def _get_word_shape(first: int, rest: int) -> int:
    """Classify a token from the class flags of its ``first`` character and of the ``rest``."""
    if first == _NEWLINE:
        return BREAK
    if (first | rest) & _DIGIT:
        return _NUMBER if first | rest == _DIGIT else _CODE
    if (first | rest) & _OTHER:
        return _UNCASED
    if first == _UPPER:
        return {0: _INITIAL, _LOWER: _CAPITALISED, _UPPER: _CAPITALS}.get(rest, _CAMEL)
    return _CAMEL if rest & _UPPER else _SMALL


_WORD_SHAPES = np.fromfunction(np.vectorize(_get_word_shape), (64, 64), dtype=int)
