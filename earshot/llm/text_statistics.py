"""Text quality features that separate prose from junk in any whitespace-delimited language."""

import math
import operator
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np

STATISTICS = (
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_word_share",
    "vocabulary_growth",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "finished_line_share",
)

_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _PLAIN = range(5)
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»¿。、，"
_SENTENCE_TERMINATORS = tuple('.?!"”»。')
_SHORT_WORD_LENGTH = 3


def build_char_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    Higher code points are clipped to the last entry, so they are classified as symbols.
    """

    def classify(character: str) -> int:
        if character.isupper():
            return _UPPER
        if character.isdigit():
            return _DIGIT
        if character.isspace() or unicodedata.category(character)[0] in "LM":
            return _PLAIN
        return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def statistics(text: str, classes: np.ndarray) -> list[float]:
    """Compute `STATISTICS` over the full text. Return all zeros if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_ratios = np.bincount(
        classes.take(code_points, mode="clip"), minlength=_PLAIN
    ) / len(text)
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    word_counts = Counter(words)
    num_words = len(words)
    word_lengths = np.fromiter(map(len, words), np.int64, num_words)
    return [
        *class_ratios[:_PLAIN].tolist(),
        math.log1p(num_words),
        math.log1p(word_lengths.mean()),
        math.log1p(num_words / len(lines)),
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / num_words,
        math.log1p(len(word_counts)) / math.log1p(num_words),
        (max(word_counts.values()) - 1) / num_words,
        sum(map(operator.eq, words, words[1:])) / num_words,
        (num_words - 1 - len(set(pairwise(words)))) / num_words,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / len(lines),
    ]
