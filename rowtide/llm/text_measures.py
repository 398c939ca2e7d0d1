"""Text metrics used by quality rules. Each metric is computed lazily and cached."""

from collections import Counter
from functools import cached_property
from operator import eq

REPEAT_WINDOW = 8

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


class TextMeasures:
    """Metrics for a single text. Words are split on ASCII whitespace, and lines on line feeds."""

    def __init__(self, text: str) -> None:
        self.text = text
        self._utf8 = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self._utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self._utf8.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self.count_of(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of duplicate lines, excluding first occurrences."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_share(self) -> float:
        """Fraction of line bytes in duplicate lines, excluding first occurrences."""
        return (
            1 - sum(map(len, set(self.lines))) / sum(map(len, self.lines))
            if self.n_dup_lines
            else 0.0
        )

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated n-grams of length ``REPEAT_WINDOW``, including first occurrences."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts, total, covered_end = Counter(ngrams), 0, 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                total = total + start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
        return total

    @cached_property
    def n_doubled_words(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(eq, self.words, self.words[1:]))

    def count_of(self, characters: bytes) -> int:
        """Count all occurrences of the given ASCII characters."""
        return len(self._utf8) - len(self._utf8.translate(None, characters))
