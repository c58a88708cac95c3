"""Line-level cleaning and quality filtering using only Spark SQL expressions.

Menus, site notices and noise usually appear on their own lines. Each line is therefore checked
against punctuation, navigation and boilerplate rules, and failing lines are removed. A document is
rejected if it loses too much text. Very short or highly repetitive documents are always rejected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    exists,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from repeatbuyer.llm.columns import let, text_or_empty, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
MENU_SEPARATOR = "[|»›•·]| [>/] "
REPEATED_PUNCTUATION = "[!?]{2,}"
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*+(?!\S)|[。！？؟।]"""

# Every menu separator, symbol and repeated punctuation match contains one of these characters.
_MARK_CHARACTER = "[|»›•·/#*$%&<>!?]"

# Phrases that identify a short line as site boilerplate rather than content.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "click here",
    "share this",
    "subscribe to our",
    "sign up for our",
    "lorem ipsum",
)


class QualityRules(NamedTuple):
    """Thresholds for the quality rules.

    Attributes:
        max_marks_per_word: A line fails at this many menu separators, symbols or runs of ! and ?
            per word, provided it has at least two of that type.
        max_notice_words: Longer lines count as prose even if they contain a boilerplate phrase.
        max_lost_percent: Maximum percentage of word characters that cleaning may remove.
        min_words: Minimum number of words in a document.
        repeat_window: N-gram size. A word is repeated if it is part of a duplicated n-gram.
        max_repeat_percent: Maximum percentage of repeated words in a document.
    """

    max_marks_per_word: float = 0.25
    max_notice_words: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_lost_percent: float = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Clean each document and flag whether it passes. Words are split on ASCII whitespace.

    The added columns are:

    - for the original text: ``n_words``; ``word_chars``, their length in code points;
      ``n_symbols``; ``n_dup_lines``, the number of non-blank lines that duplicate an earlier one;
      ``n_repeat_words``; and ``base_failed``, true if the text is too short or too repetitive;
    - ``clean_text``, the text without its failing lines; ``removed_lines``, the zero-based number
      and ``rule`` of each removed line; and ``lost_chars``, their words' length in code points;
    - ``kept``, true unless the document failed or lost too much text. Thresholds are inclusive.

    Null text is treated as empty and rejected. Texts are never truncated. Rows are processed
    independently, so duplicates are preserved. Empty input returns no rows.
    """
    text = text_or_empty(text_column)
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = transform(split(text, "\n"), lambda line, i: _evaluate_line(line, i, rules))
    with_metrics = with_struct_fields(
        docs, let(words, lambda tokens: _word_metrics(text, tokens, rules))
    )
    cleaned = with_struct_fields(with_metrics, let(lines, _line_metrics))

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _evaluate_line(line: Column, line_number: Column, rules: QualityRules) -> Column:
    """Annotate a line with the first rule it fails, if any. Blank lines always pass.

    Counting is expensive, so marks and words are only counted in lines with a mark character.
    """

    def has_high_density(pattern: str) -> Column:
        limit = rules.max_marks_per_word * regexp_count(line, lit(WORD))
        return let(regexp_count(line, lit(pattern)), lambda n: (n >= 2) & (n >= limit))

    is_short = ~line.rlike(rf"\A\s*+(?:\S++\s++){{{rules.max_notice_words}}}\S")
    phrases = lit([phrase.lower() for phrase in rules.boilerplate]).cast(
        "array<string>"
    )
    has_boilerplate = let(
        lower(line), lambda lowered: exists(phrases, lambda p: lowered.contains(p))
    )

    def find_failed_rule(has_marks: Column) -> Column:
        return (
            when(~line.rlike(WORD), None)
            .when(has_marks & has_high_density(MENU_SEPARATOR), "navigation")
            .when(is_short & has_boilerplate, "boilerplate")
            .when(has_marks & has_high_density(SYMBOL), "symbols")
            .when(has_marks & has_high_density(REPEATED_PUNCTUATION), "exclaiming")
            .when(~line.rlike(SENTENCE_END), "unpunctuated")
        )

    rule = let(line.rlike(_MARK_CHARACTER), find_failed_rule)
    return struct(line_number.alias("number"), rule.alias("rule"), line.alias("text"))


def _line_metrics(lines: Column) -> Column:
    passed = F.filter(lines, lambda line: line.rule.isNull())
    failed = F.filter(lines, lambda line: line.rule.isNotNull())
    non_blank = F.filter(lines.text, lambda line: line.rlike(WORD))
    n_dup_lines = let(
        non_blank, lambda texts: size(texts) - size(array_distinct(texts))
    )
    removed_chars = regexp_replace(array_join(failed.text, ""), r"[\x20\x09-\x0D]+", "")
    return struct(
        n_dup_lines.cast("bigint").alias("n_dup_lines"),
        array_join(passed.text, "\n").alias("clean_text"),
        transform(failed, lambda line: line.dropFields("text")).alias("removed_lines"),
        length(removed_chars).cast("bigint").alias("lost_chars"),
    )


def _word_metrics(text: Column, words: Column, rules: QualityRules) -> Column:
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words covered by duplicated n-grams. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step).window for step in (-1, 1)
            )
            return (ngram.window == prev_ngram) | (ngram.window == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    positions = sequence(lit(1), size(words) - ngram_size + 1)
    ngrams = transform(
        positions, lambda pos: array_join(F.slice(words, pos, ngram_size), " ")
    )
    return when(size(words) > ngram_size, let(ngrams, count_repeats)).otherwise(0)
