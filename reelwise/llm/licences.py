"""Rule-based licence detection by sentence matching (based on German et al., ASE 2010).

Sentences are normalised and mapped to the names of known licence sentences. Ordered rules then
match the sequence of names. Everything runs as column expressions in one scan, with no shuffle.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from reelwise.llm.documents import text_column
from reelwise.llm.licence_rules import (
    CATEGORIES,
    LICENCE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Notices are line-wrapped, so a single newline is not a sentence end. Nor is a dot in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|:\s*\n|\n[^\p{L}\p{N}\n]{0,16}\n"
_UNKNOWN = "unknown"


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each text. Return one row per input row, with:

    - ``doc_id``, and the ``sentence_ids`` of its licence sentences in text order;
    - the distinct ``licences`` in order of first occurrence;
    - the most restrictive ``category`` among them, or ``none``;
    - ``needs_review``, true if a licence sentence is unknown or not part of any matched rule.

    Sentences unrelated to licensing are skipped, so they do not interrupt a match. Null or empty
    texts have no licences, and long texts are not truncated. Earlier rules take precedence.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives an
    empty result.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))

    candidates = when(
        has_keyword(col("text")),
        F.filter(split("text", _SENTENCE_END_PATTERN), has_keyword),
    )
    sentence_names = transform(
        transform(candidates, _normalise_sentence),
        lambda s: _match_sentence_names(s, patterns),
    )
    sequences = docs.select("doc_id", lower(text_column()).alias("text")).select(
        "doc_id", concat_ws("", sentence_names).alias("sequence")
    )
    # Each rule replaces the "<sentence>" names it matches with its "[index]".
    rewritten = col("sequence")
    for index, rule in enumerate(rules):
        rewritten = regexp_replace(rewritten, _rule_to_pattern(rule), f"[{index}]")
    matched_rules = regexp_extract_all("read", lit(r"\[(\d+)\]")).cast("array<int>")

    def lookup_by_rule(values: list) -> Column:
        return transform(matched_rules, lambda index: lit(values)[index])

    strictest_index = array_max(
        lookup_by_rule([CATEGORIES.index(rule.category) for rule in rules])
    )
    return sequences.withColumn("read", rewritten).select(
        "doc_id",
        regexp_extract_all("sequence", lit("<(.*?)>")).alias("sentence_ids"),
        array_distinct(lookup_by_rule([rule.licence for rule in rules])).alias(
            "licences"
        ),
        coalesce(get(lit(CATEGORIES), strictest_index), lit("none")).alias("category"),
        col("read").contains("<").alias("needs_review"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    normalised = regexp_replace(sentence, "licenc", "licens")
    normalised = regexp_replace(normalised, r"(?<=\d)\+", " or later")
    return trim(regexp_replace(normalised, r"[^\p{L}\p{N}]+", " "))


def _match_sentence_names(sentence: Column, patterns: Mapping[str, str]) -> Column:
    names = (
        when(sentence.rlike(pattern), f"<{name}>") for name, pattern in patterns.items()
    )
    unknown = when(sentence.rlike(r"\blicensed?\b"), f"<{_UNKNOWN}>")
    return coalesce(nullif(concat_ws("", *names), lit("")), unknown)


def _rule_to_pattern(rule: LicenceRule) -> str:
    terms = (
        re.fullmatch(r"(.+?)(\??)", term).groups() for term in rule.sentences.split()
    )
    return "".join(f"(?:<(?:{names})>){quantifier}" for names, quantifier in terms)
