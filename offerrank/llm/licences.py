"""Sentence-based licence detection using only built-in DataFrame functions, with no shuffle.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010): each licence-related sentence is mapped to an id,
and licences are matched as sequences of ids.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from offerrank.llm.licence_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    SENTENCE_OPENERS,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    STRONG_STEMS,
    LicenceRule,
)

UNKNOWN_SENTENCE = "unknown"

# A line break ends a sentence only before a blank line or a sentence opener, because licence text
# is usually hard-wrapped, often inside comments.
_LINE_START = r"\n[ \t\r*#/;%!<>-]*+"
_SENTENCE_END = rf"[.!?:](?<!\b[vV]\.|[Ii]dentifier:|[Ll]icen[sc]e:)(?=\s)|{_LINE_START}(?=\n|{'|'.join(SENTENCE_OPENERS)})"
# Patterns and their replacements, applied in order to lower-cased text.
_NORMALISATION_STEPS = (
    (r"\.(?!\d)|(?<!\d)\.", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"\bv(?:ersion|er)? ?(?=\d)", ""),
)


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = LICENCE_RULES,
) -> DataFrame:
    """Detect licences in each document's full `text`, returning one row per input row with its `doc_id`.

    `licences` lists the matches in rule order, and `category` is the most restrictive of their categories.
    `sentence_ids` lists the licence-related sentences in text order. Those that match no pattern are `unknown`:
    they break a sequence, since an added clause changes a licence, and are counted in `n_unknown` for manual review.
    Texts without licence content, including null or empty ones, get empty lists and a null category.
    """
    sentences = transform(
        split(coalesce("text", lit("")), _SENTENCE_END),
        lambda sentence: lower(sentence),
    )
    # The stem prefilter is only safe for the built-in patterns.
    if set(patterns.values()) <= set(SENTENCE_PATTERNS.values()):
        sentences = F.filter(
            sentences, lambda sentence: sentence.rlike(_build_stem_pattern(LEGAL_STEMS))
        )
    labels = transform(
        transform(sentences, _normalise_sentence),
        lambda sentence: _classify_sentence(sentence, patterns),
    )
    classified = docs.select("doc_id", array_compact(labels).alias("sentence_ids"))
    matched = classified.withColumn("found", _apply_rules("sentence_ids", rules))
    return matched.select(
        "doc_id",
        array_distinct("found.licence").alias("licences"),
        get(lit(list(CATEGORIES)), array_max("found.strictness")).alias("category"),
        "sentence_ids",
        size(
            F.filter(
                "sentence_ids", lambda sentence_id: sentence_id == UNKNOWN_SENTENCE
            )
        ).alias("n_unknown"),
    )


def _build_stem_pattern(stems: Sequence[str]) -> str:
    return rf"(?<![a-z])(?:{'|'.join(stems)})".replace(" ", r"[\W_]+")


def _normalise_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, step: regexp_replace(text, *step),
            _NORMALISATION_STEPS,
            sentence,
        )
    )


def _classify_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the id of the first matching pattern.

    An unmatched sentence is `unknown` if it contains a strong stem, and otherwise null (unrelated to licensing).
    """
    matches = (
        when(sentence.rlike(f"(?:^| )(?:{pattern})(?: |$)"), name)
        for name, pattern in patterns.items()
    )
    return coalesce(
        *matches,
        when(sentence.rlike(_build_stem_pattern(STRONG_STEMS)), UNKNOWN_SENTENCE),
    )


def _apply_rules(ids_col: str, rules: Sequence[LicenceRule]) -> Column:
    """Return an array of the matching rules. Sentence ids are bracketed so sequences can be matched as substrings."""
    rule_array = array(
        *(
            struct(
                lit(rule.licence).alias("licence"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
                lit(f"[{rule.sentences.replace(' ', '][')}]").alias("sequence"),
                lit(rule.fallback).alias("fallback"),
            )
            for rule in rules
        )
    )

    def make_state(remaining_ids: Column, matched_rules: Column) -> Column:
        return struct(remaining_ids.alias("unused"), matched_rules.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = acc.unused.contains(rule.sequence) & ~(
            rule.fallback & (size(acc.found) > 0)
        )
        next_state = make_state(
            replace(acc.unused, rule.sequence, lit("[]")), array_append(acc.found, rule)
        )
        return when(is_match, next_state).otherwise(acc)

    empty_array = F.slice(rule_array, 1, 0)
    initial_state = make_state(
        concat(lit("["), array_join(ids_col, "]["), lit("]")), empty_array
    )
    return when(
        size(ids_col) > 0, aggregate(rule_array, initial_state, apply_rule).found
    ).otherwise(empty_array)
