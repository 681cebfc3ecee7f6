"""What can be measured in one text by itself, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    remove_chars,
    words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending positions cover together."""
    width = F.lit(REPEAT_WINDOW)
    own = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
    )
    return F.aggregate(own, F.lit(0), lambda total, count: total + count)


def _repeated_ngram_starts(keys: Column, starts: Column) -> Column:
    """The ascending ``starts`` of those windows whose key another window has too."""

    def repeated(ranked: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = F.get(ranked, i - 1)
            after = F.get(ranked, i + 1)
            return (window.key == before.key) | (window.key == after.key)

        return F.sort_array(F.filter(ranked, has_twin).start)

    windows = F.zip_with(
        keys, starts, lambda k, at: F.struct(k.alias("key"), at.alias("start"))
    )
    return bind_once(F.sort_array(windows), repeated)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a five-word window that the text has twice or more.

    Windows are hashed first, and only those that share a hash are spelt out and compared.
    """
    width = REPEAT_WINDOW
    starts = F.sequence(F.lit(0), F.size(tokens) - width)

    def hashed(start: Column) -> Column:
        return F.xxhash64(*(F.get(tokens, start + step) for step in range(width)))

    def confirmed(suspects: Column) -> Column:
        spelt = F.transform(
            suspects, lambda at: F.concat_ws(" ", F.slice(tokens, at + 1, width))
        )
        return bind_once(_repeated_ngram_starts(spelt, suspects), _count_covered_words)

    def covered(hashes: Column) -> Column:
        count = bind_once(_repeated_ngram_starts(hashes, starts), confirmed)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), count
        ).otherwise(0)

    return F.when(
        F.size(tokens) > width, bind_once(F.transform(starts, hashed), covered)
    ).otherwise(0)


def compute_text_counts(docs: DataFrame, *carried: ColumnOrName) -> DataFrame:
    """The ``carried`` columns and the counts below for each whole ``text``; all 0 for null.

    Time grows as n log n with the words of a text.
    """
    names = docs.select(*carried).columns
    text = F.col("text")
    tokens = F.col("tokens")
    lines = F.col("lines")
    split = docs.select(
        *carried,
        null_to_empty("text").alias("text"),
        F.length(null_to_empty("text")).alias("characters"),
        words("text").alias("tokens"),
        F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )

    def characters_of(kind: str) -> Column:
        return F.col("characters") - F.length(remove_chars(text, kind))

    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": characters_of(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_non_letters": characters_of(rf"^\p{{L}}\p{{M}}{WHITESPACE_CHARS}"),
        "n_capitals": characters_of(r"\p{Lu}"),
        "n_echoed_words": F.size(
            F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
        ),
    }
    return split.select(
        *names, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def quality_signals() -> dict[str, Column]:
    """The ratios of ``text_counts`` that tell prose from junk; all 0 for a text without words."""

    def ratio(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "symbols": ratio("n_symbols", "n_words"),
        "duplicate_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "non_letters": ratio("n_non_letters", "word_chars"),
        "capitals": ratio("n_capitals", "word_chars"),
        "echoed_words": ratio("n_echoed_words", "n_words"),
    }
