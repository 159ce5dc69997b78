"""Pre-tokenization for byte-level BPE: find the word boundaries that merges cannot cross.

A word is a run of letters, digits or other symbols with an optional leading space; an English
contraction; a run of whitespace; or a special token. Each boundary depends only on a few adjacent
characters, so a whole window of a stream can be split with vectorized operations.
"""

import re
import sys
from collections.abc import Collection

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_SIGN, _LETTER, _DIGIT, _SPACE, _SPECIAL = range(5)
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class WordSplitter:
    """Finds word boundaries in a window. Those in the last ``context`` bytes are provisional."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)))
        self._kinds = _character_classes()
        self.context = len(longest_first[0]) + 8

    def word_starts(self, window: bytes) -> np.ndarray:
        """Return the byte offset of each word start. The window may begin or end mid-character."""
        data = np.frombuffer(window, np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        # A truncated character at the end decodes to a single U+FFFD.
        text = window.lstrip(bytes(range(0x80, 0xC0))).decode(errors="replace")
        byte_classes = np.full(len(data), _SPECIAL, np.uint8)
        byte_classes[char_offsets] = self._kinds[_code_points(text)]
        special_spans = [match.span() for match in self._special.finditer(window)]
        for start, stop in special_spans:
            byte_classes[start:stop] = _SPECIAL

        classes = np.pad(byte_classes[char_offsets], 1, constant_values=_SPECIAL)
        prev_class = classes[:-2]
        char_class = classes[1:-1]
        next_class = classes[2:]
        has_leading_space = (char_class < _SPACE) & (data[char_offsets - 1] == ord(" "))
        is_last_space = (char_class == _SPACE) & (next_class < _SPACE)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[char_offsets] = (
            (char_class != prev_class) & ~has_leading_space
        ) | is_last_space
        is_start[[0, *(start for start, _ in special_spans)]] = True
        for match in _CONTRACTION_PATTERN.finditer(window):
            if is_start[match.start()]:
                is_start[match.start() + 1], is_start[match.end()] = False, True
        return np.flatnonzero(is_start[:-1])


def _character_classes() -> np.ndarray:
    """Return each code point's character class, using the Unicode version of ``tokenizers``."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_DIGIT, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        classes[_code_points(matching_chars)] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
