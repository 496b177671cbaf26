"""Text metrics as Spark expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it repeatedly or in a loop over an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("bigint")


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0))
    )


def _count_duplicates(values: Column) -> Column:
    return bind_once(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling its width. Trailing windows are truncated."""

    def double_width(width: int) -> Callable[[Column], Column]:
        return lambda arr: F.zip_with(
            arr, F.slice(arr, width + 1, F.size(arr)), lambda a, b: F.xxhash64(a, b)
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while 2 * width <= REPEAT_WINDOW_WORDS:
        hashes, width = bind_once(hashes, double_width(width)), 2 * width
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. A hash pre-check skips the sort for most texts."""

    def window_at(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.phrase == F.get(sorted_windows, i - 1).phrase) | (
                window.phrase == F.get(sorted_windows, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW_WORDS), window_at
        )
    )
    may_repeat = (F.size(words) > REPEAT_WINDOW_WORDS) & (
        _count_duplicates(_window_hashes(words)) > 0
    )
    return F.when(
        may_repeat,
        bind_once(bind_once(windows, find_repeated_starts), count_covered_words),
    ).otherwise(0)


# Maps each count name to a function that builds its expression from the text and words columns.
COUNT_EXPRESSIONS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "n_distinct_words": lambda text, words: F.size(F.array_distinct(words)),
    "n_short_words": lambda text, words: F.size(
        F.filter(words, lambda word: F.length(word) <= 3)
    ),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_matching_chars(text, SYMBOL_PATTERN),
    "n_marks": lambda text, words: _count_matching_chars(text, r"[\p{P}\p{S}]"),
    "n_capitals": lambda text, words: _count_matching_chars(text, r"\p{Lu}"),
    "n_digits": lambda text, words: _count_matching_chars(text, "[0-9]"),
    "n_stops": lambda text, words: _count_matching_chars(text, "[.!?]"),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


class TextMetrics:
    """Provides the `COUNT_EXPRESSIONS` for a non-null text. Each is evaluated where it is used, unless `precomputed`."""

    def __init__(
        self,
        text: Column,
        words: Column,
        precomputed: Mapping[str, Column] | None = None,
    ):
        self.text = text
        self.words = words
        self._known = precomputed or {}

    @classmethod
    def from_columns(cls, precomputed: Iterable[str] = ()) -> TextMetrics:
        """Build metrics from the columns of a DataFrame returned by `with_counts`."""
        return cls(
            F.col("text"), F.col("words"), {name: F.col(name) for name in precomputed}
        )

    def __getitem__(self, name: str) -> Column:
        return (
            self._known[name]
            if name in self._known
            else COUNT_EXPRESSIONS[name](self.text, self.words).cast("bigint")
        )

    def ratio(self, numerator: str, denominator: str) -> Column:
        """Return the ratio of two counts, or 0 if both are 0."""
        return self[numerator] / F.greatest(self[denominator], F.lit(1))


def with_counts(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Tokenize `text` into a `words` column and add a column for each count in `names`."""
    metrics = TextMetrics.from_columns()
    return df.withColumn("words", extract_words(F.col("text"))).withColumns(
        {name: metrics[name] for name in names}
    )
