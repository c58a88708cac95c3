"""Detect licences in text with a positional inverted index of rare words, in pure Spark SQL.

Each template is indexed by the positions of its anchor words, those with the highest inverse
document frequency (IDF). Every anchor word in a text is looked up, and each posting votes for the
start offset it implies for its template. Only candidates with at least two votes are verified
against the template and its required key phrases. The index is a literal in the query plan, so the
scan needs no shuffle, and a non-anchor word costs a single hash set lookup.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from repeatbuyer.llm.columns import ascii_lower, let, text_or_empty, with_struct_fields
from repeatbuyer.llm.license_templates import TEMPLATES, Template
from repeatbuyer.llm.words import WORD_PATTERN

# Notices get more anchor words than names, since some of their words may have been changed.
NAME_ANCHORS, NOTICE_ANCHORS = 2, 8

# Maximum distance, in words, that insertions or deletions may shift part of a notice.
MAX_EXTRA_WORDS = 12

MIN_COVERAGE = 0.7

# A licence name alone may be just a mention, so it scores lower than any notice.
NAME_SCORE = 0.5

# Rare in templates but common in English text. For IDF, they count as occurring in every template.
STOP_WORDS = (
    "a all and any are as by for in into is it not of or that the to with".split()
)

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_CATALOGUE_SCHEMA = (
    "array<struct<label: string, length: int, slack: int, worth: double, phrases: array<string>,"
    " terms: array<struct<word: string, share: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_column: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words``, ``license_matches``, sorted distinct ``licenses`` and the maximum ``score``.

    Matching ignores punctuation and ASCII case. Each match has a zero-based ``start`` word offset,
    a ``template`` index (the sort tie-breaker), a ``label`` and a ``score``. A notice's score is the
    IDF-weighted fraction of its words that are present, and must be at least ``min_coverage``. A
    notice split by inserted text may match once per fragment.

    Texts are never truncated. Null or empty text has no words, no matches and a score of 0. Rows
    are processed independently, so duplicates are preserved and empty input returns an empty
    DataFrame.
    """
    postings, catalogue = _build_inverted_index(templates)

    def summarise_matches(words: Column, matches: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            matches.alias("license_matches"),
            sort_array(array_distinct(matches.label)).alias("licenses"),
            coalesce(array_max(matches.score), lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        candidates = _find_candidate_matches(words, postings, len(catalogue))
        results = transform(
            candidates,
            lambda candidate: _verify_match(words, candidate, catalogue, min_coverage),
        )
        matches = F.filter(results, lambda match: match.isNotNull())
        return let(
            matches, lambda bound_matches: summarise_matches(words, bound_matches)
        )

    words = regexp_extract_all(
        ascii_lower(text_or_empty(text_column)), lit(WORD_PATTERN), 0
    )
    return with_struct_fields(docs, let(words, scan_words))


def _build_inverted_index(
    templates: Sequence[Template],
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Return the postings for each anchor word and the metadata needed to verify each template."""
    template_words = [_split_words(template.text) for template in templates]
    if not template_words or min(map(len, template_words)) < 2:
        raise ValueError("There must be templates, each of two words or more")
    doc_freq = Counter(word for words in template_words for word in set(words))
    doc_freq |= Counter(dict.fromkeys(STOP_WORDS, len(templates)))
    idf = {word: math.log(1 + len(templates) / n) for word, n in doc_freq.items()}

    postings, catalogue = defaultdict(list), []
    for template_index, (template, words) in enumerate(zip(templates, template_words)):
        is_notice = bool(template.key_phrases)
        ranked_words = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])
        for position, word in ranked_words[
            : NOTICE_ANCHORS if is_notice else NAME_ANCHORS
        ]:
            postings[word].append({"template": template_index, "position": position})
        weights = {word: idf[word] for word in words}
        total_weight = sum(weights.values())
        phrases = template.key_phrases or [template.text]
        catalogue.append(
            {
                "label": template.label,
                "length": len(words),
                "slack": MAX_EXTRA_WORDS if is_notice else 0,
                "worth": 1.0 if is_notice else NAME_SCORE,
                "phrases": [
                    f" {' '.join(_split_words(phrase))} " for phrase in phrases
                ],
                "terms": [
                    {"word": f" {w} ", "share": weight / total_weight}
                    for w, weight in weights.items()
                ],
            }
        )
    return postings, catalogue


def _find_candidate_matches(
    words: Column, postings: dict[str, list[dict]], n_templates: int
) -> Column:
    """Return sorted (start, template) pairs with at least two votes, each encoded as one integer."""

    def get_votes(word_index: Column) -> Column:
        return transform(
            _typed_literal(postings, _POSTINGS_SCHEMA)[words[word_index]],
            lambda posting: (word_index - posting.position).cast("bigint") * n_templates
            + posting.template,
        )

    def find_duplicates(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda vote, i: (vote == get(sorted_votes, i - 1))
            & ~vote.eqNullSafe(get(sorted_votes, i - 2)),
        )

    nullable_indices = transform(words, lambda word, i: when(word.isin(*postings), i))
    anchor_indices = F.filter(
        nullable_indices, lambda word_index: word_index.isNotNull()
    )
    return let(
        sort_array(flatten(transform(anchor_indices, get_votes))), find_duplicates
    )


def _verify_match(
    words: Column, candidate: Column, catalogue: list[dict], min_coverage: float
) -> Column:
    """Return a candidate's match struct, or null if it fails the key phrase or coverage check."""
    template_index = pmod(candidate, len(catalogue)).cast("int")
    start = floor(candidate / len(catalogue)).cast("int")
    template = _typed_literal(catalogue, _CATALOGUE_SCHEMA)[template_index]
    window_start = greatest(start - template.slack, lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        start + template["length"] + template.slack - window_start,
    )

    def match_passage(passage: Column) -> Column:
        matched_terms = F.filter(
            template.terms, lambda term: passage.contains(term.word)
        )
        coverage = F.round(
            aggregate(matched_terms.share, lit(0.0), lambda acc, x: acc + x), 4
        )
        has_phrases = forall(template.phrases, lambda phrase: passage.contains(phrase))
        match = struct(
            greatest(start, lit(0)).cast("bigint").alias("start"),
            template_index.alias("template"),
            template.label.alias("label"),
            (template.worth * coverage).alias("score"),
        )
        return when(has_phrases & (coverage >= min_coverage), match)

    return let(concat(lit(" "), array_join(window_words, " "), lit(" ")), match_passage)


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _typed_literal(value: dict | list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
