"""Words of review texts and the stop-word filter.

A word is a maximal run of a-z, 0-9 and _ in the lower-cased text, so 'café'
gives 'caf', "didn't" gives 'didn' and 't', 'wi-fi' gives 'wi' and 'fi', and
CJK text gives nothing. Every occurrence counts; words on the stop-word list
are dropped.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = "[a-z0-9_]+"

# Stop-word lists above this size are not inlined into expressions.
INLINE_LIMIT = 20_000


def tokens(c: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """All words of a text, stop words included; empty array for NULL text."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(F.lower(x), F.lit(pattern), 0), F.array().cast("array<string>"))


class StopWords:
    """A stop-word list read from a table.

    Rows of words lose their stop words by an anti join (:meth:`drop_from`), for
    which the list may have any size. Where a row's words stay in an array, the
    list is part of the expression: it is then read once, on first use, and a
    list of more than ``limit`` words is refused rather than pulled to the driver.
    """

    def __init__(self, words: DataFrame, column: str = "word", limit: int = INLINE_LIMIT):
        self.table = words.select(F.col(column).alias("stop_word")).where(F.col("stop_word").isNotNull())
        self.limit = limit

    @cached_property
    def words(self) -> list[str]:
        found = self.table.distinct().limit(self.limit + 1).collect()
        if len(found) > self.limit:
            raise ValueError(f"stop-word table holds more than {self.limit} distinct words")
        return sorted(r.stop_word for r in found)

    def drop_from(self, rows: DataFrame, column: str = "word") -> DataFrame:
        """The rows whose word is no stop word."""
        return rows.join(self.table, F.col(column) == F.col("stop_word"), "left_anti")

    def is_stop(self, word: Column) -> Column:
        if not self.words:
            return F.lit(False)
        return word.isin(self.words)

    def words_of(self, c: Column | str, pattern: str = WORD_PATTERN) -> Column:
        """The words of a text without stop words, in order, repeats kept."""
        return F.filter(tokens(c, pattern), lambda w: ~self.is_stop(w))

    def count_words(self, c: Column | str) -> Column:
        """Number of word occurrences in a text, stop words left out; 0 for NULL."""
        return F.size(self.words_of(c))


def explode_words(df: DataFrame, text: str, stop: StopWords, keep: list[str] | tuple[str, ...] = (), name: str = "word") -> DataFrame:
    """One row per word occurrence of ``text``, carrying the ``keep`` columns."""
    return stop.drop_from(df.select(*keep, F.explode(tokens(text)).alias(name)), name)


def word_counts(df: DataFrame, words: str) -> DataFrame:
    """(other columns, word, hits): how often each word is in a row's array of words. Rows stay in
    their task: equal words stand together once sorted, and the places where they start say it all."""
    keep = [c for c in df.columns if c != words]
    ordered = df.where(F.size(words) > 0).select(*keep, F.sort_array(words).alias("w"))
    new = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: (i == 0) | (F.get("w", i) != F.get("w", i - 1)))
    starts = ordered.select(*keep, "w", new.alias("starts"))
    hits = F.transform("starts", lambda i, k: F.struct(F.get("w", i).alias("word"), (F.coalesce(F.get("starts", k + 1), F.size("w")) - i).alias("hits")))
    return starts.select(*keep, F.inline(hits))
