"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

No shuffle or UDF is needed. Every count is exact and requires at most one sort of a document's
words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.binding import let
from feedledger.llm.columns import WORD, text_or_empty
from feedledger.llm.frames import flatten_doc


@dataclass(frozen=True)
class QualityRule:
    """A range check on the `count` metric, or on the ratio `count / per` if `per` is set.

    The bounds `least` and `most` are inclusive. A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column that is true if the `text_counts` struct violates this rule."""
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repetitive", "n_repeat_words", "n_words", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.25),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    QualityRule("short_lines", "n_words", "n_lines", least=3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_REPEAT_WINDOW = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `failed_rules` (rule names) and `kept` (true if no rule failed).

    Each row is evaluated on its text alone, so ids may be null or duplicated. Null text is treated
    as empty, with all counts zero. Long text is never truncated.
    """
    referenced_counts = {
        count for rule in rules for count in (rule.count, rule.per) if count
    }
    if unknown := referenced_counts.difference(COUNT_COLUMNS):
        raise ValueError(
            f"unknown counts {sorted(unknown)}; choose from {COUNT_COLUMNS}"
        )
    with_counts = docs.select(
        F.struct("*").alias("doc"),
        text_counts(text_or_empty(), stop_words).alias("counts"),
    )
    counts = F.col("counts")
    rule_results = F.array(
        *[F.when(rule.is_broken(counts), rule.name) for rule in rules]
    )
    failed_rules = F.array_compact(rule_results.cast("array<string>"))
    count_columns = {name: counts[name] for name in COUNT_COLUMNS}
    return flatten_doc(
        with_counts,
        **count_columns,
        failed_rules=failed_rules,
        kept=F.size(failed_rules) == 0,
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the `COUNT_COLUMNS` for `text`. Lines with no words are not counted."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(
                F.filter(lines, lambda line: F.substring(line, 1, 16).rlike(pattern))
            )

        def ends_with_ellipsis(line: Column) -> Column:
            return line.endswith("...") | line.endswith("…")

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted as longs with
    a hash in the high 32 bits and the position in the low bits. Only n-grams that share a hash are
    then compared as text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos)

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.array(*[ngram["at"] + offset for offset in range(_REPEAT_WINDOW)])

    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), encode_ngram
    )
    candidates = _items_with_duplicate_keys(codes, lambda code: F.shiftright(code, 32))
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["text"]
    )
    n_covered = F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )
    return F.when(F.size(words) > _REPEAT_WINDOW, n_covered).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = F.get(sorted_items, i - 1)
            next_item = F.get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
