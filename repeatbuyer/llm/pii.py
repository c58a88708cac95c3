"""Finding and masking personal data, in Spark SQL expressions alone.

Regular expressions propose spans, validators such as the Luhn and mod-97 checksums confirm them,
and the words next to a span raise or lower its score. Every pattern runs in linear time and without
recursion, so a text that is one endless number costs no more than any other.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

from repeatbuyer.llm.columns import let, prefix_scan, text_or_empty, with_struct_fields

MIN_SCORE = 0.5

# Size of the context window before and after a span, in characters.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2

# A number that follows one of these words is less likely to be personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|order|invoice|serial|isbn|sku|tracking|checksum"
)


class Recognizer(NamedTuple):
    """One way to find one kind of personal data.

    Attributes:
        pattern: Its leftmost matches that do not overlap are the proposed spans.
        clue: A simple pattern without which a text cannot match, and is not searched.
        score: The score of a confirmed span, before context.
        context: Words, as alternatives of a pattern, that speak for this kind.
        confirm: Is true for a valid match. Any other is dropped whole.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = isnotnull


def passes_luhn(digits: Column) -> Column:
    """Check that the digit sum is a multiple of 10, doubling every second digit from the right."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN is 1 mod 97, with its first four characters last and A-Z as 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return when(
        length(_extract_digits(match)).between(12, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


def _looks_random(match: Column) -> Column:
    n_distinct_chars = size(array_distinct(split(match, "")))
    return (regexp_count(match, lit("[0-9][A-Za-z]")) >= 2) & (n_distinct_chars >= 10)


RECOGNIZERS = (
    Recognizer(
        "email",
        # Only try at the start of a local part or the end of the last match; results are unchanged.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.85,
        context="e-?mail|mail|contact|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="[0-9]",
        score=0.7,
        context="ip|address|host|server|client",
        confirm=_is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        clue="[0-9]",
        score=0.8,
        context="card|credit|debit|visa|mastercard|amex|cvv",
        confirm=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue="[0-9]",
        score=0.75,
        context="phone|tel|telephone|mobile|call|fax",
        confirm=_is_phone,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})\b",
        clue="[0-9]",
        score=0.9,
        context="iban|account|bank|transfer",
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        clue="[0-9]",
        score=0.4,
        context="ssn|social security|taxpayer",
        confirm=_is_issued_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!-?[0-9])",
        clue="[0-9]",
        score=0.4,
        context="phone|tel|telephone|mobile|call|fax",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
        clue="[0-9]",
        score=0.3,
        context="token|secret|key|apikey|password|passwd|bearer|credentials?",
        confirm=_looks_random,
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted``, the text with each span replaced by a tag like [EMAIL].

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` from
    ``min_score`` to 1. Spans are sorted by start, then by recognizer order. Spans of different
    kinds may overlap, in which case their combined range is replaced by the first span's tag.

    Texts are never truncated. Null or empty text has no spans and is left unchanged.
    Rows are processed independently, so duplicates are preserved. Empty input returns no rows.
    """
    text = col(text_column).cast("string")

    def build_result(spans: Column) -> Column:
        redacted = when(size(spans) > 0, _redact(text, spans)).otherwise(text)
        return struct(spans.alias("pii_spans"), redacted.alias("redacted"))

    spans = _find_spans(text_or_empty(text_column), recognizers)
    return with_struct_fields(
        docs, let(F.filter(spans, lambda span: span.score >= min_score), build_result)
    )


def _find_spans(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    span_arrays = []
    for prefilter, group in groupby(
        enumerate(recognizers), lambda entry: entry[1].clue
    ):
        spans = concat(*(_validated_spans(text, *entry) for entry in group))
        span_arrays.append(when(text.rlike(prefilter), spans).otherwise(array()))
    return transform(
        sort_array(concat(*span_arrays)), lambda span: span.dropFields("turn")
    )


def _validated_spans(
    text: Column, recognizer_index: int, recognizer: Recognizer
) -> Column:
    """Return validated spans. Spark omits match offsets, so sum the gap and match lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = struct(
                (end - length(matches[i])).alias("start"),
                lit(recognizer_index).alias("turn"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.confirm(matches[i]), fields)

        end_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return F.filter(
            transform(prefix_scan(end_deltas, operator.add), build_span),
            lambda s: s.isNotNull(),
        )

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0),
        lambda matches: let(
            when(size(matches) > 0, split(text, recognizer.pattern)),
            lambda gaps: locate_matches(matches, gaps),
        ),
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    prefix = right(before, lit(CONTEXT_BEFORE))
    window = concat_ws(" ", prefix, left(after, lit(CONTEXT_AFTER)))

    def has_keyword(context: Column, keywords: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    adjustment = SUPPORT * has_keyword(
        window, recognizer.context
    ) - DOUBT * has_keyword(prefix, NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing the text as UTF-32 for constant-time offset lookup."""

    def mask_spans(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            chunk = utf32.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(decode_slice(prev_end, span.start), tag)
            )

        suffix = decode_slice(array_max(max_ends), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    encoded = encode(text, "UTF-32")
    ends = prefix_scan(spans.end, greatest)
    return let(
        encoded, lambda utf32: let(ends, lambda max_ends: mask_spans(utf32, max_ends))
    )
