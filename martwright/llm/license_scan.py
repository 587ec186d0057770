"""Recognising licences by their sentences, with column expressions only.

After German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010). The legal sentences of a text are normalised and replaced by the names of
known sentences. Ordered rules then consume that sequence of names, each leaving a licence behind.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.constants import complex_lit, string_array_lit
from martwright.functions.logic import any_of
from martwright.llm.license_rules import (
    CATEGORIES,
    LEGAL_TERMS,
    PREAMBLE,
    RULES,
    SENTENCES,
    UNKNOWN,
    Rule,
    SentencePattern,
)
from martwright.llm.rows import let, unwrap_rows, wrap_rows

# A single line break doesn't end a sentence, since licence headers are wrapped; nor does "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r*#/;-]*\n"


def scan_licenses(
    documents: DataFrame,
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> DataFrame:
    """Find the licences that each whole ``text`` states. Nothing is shuffled.

    Every row is returned, with its other columns and with these, which replace any of their name:

    - ``sentence_ids``: the names of its legal sentences in order; ``unknown`` for unknown ones.
    - ``licenses``: the distinct licences that the rules make of them, in the text's order.
    - ``category``: the most restrictive of their categories; ``unknown`` if there are legal
      sentences but no rule fits; ``none`` if there are none, as in a null or empty text.

    Repeated rows get equal results, and an empty table gives an empty table.
    """
    names = _match_sentences(F.coalesce("text", F.lit("")), sentences, legal_terms)
    scan = let(
        names,
        lambda n: F.struct(n.alias("names"), _match_rules(n, rules).alias("fits")),
    )
    scanned = wrap_rows(documents, F.inline(F.array(scan)))

    licenses = string_array_lit(rule.license for rule in rules)
    strictness = complex_lit(
        [CATEGORIES.index(rule.category) for rule in rules], "array<int>"
    )
    strictest = F.array_max(F.transform("fits", lambda rule: F.get(strictness, rule)))
    undecided = F.when(F.size("names") > 0, UNKNOWN).otherwise("none")
    return unwrap_rows(
        scanned,
        sentence_ids=F.col("names"),
        licenses=F.array_distinct(
            F.transform("fits", lambda rule: F.get(licenses, rule))
        ),
        category=F.coalesce(F.get(string_array_lit(CATEGORIES), strictest), undecided),
    )


def _match_sentences(
    text: Column, known: Sequence[SentencePattern], terms: Sequence[str]
) -> Column:
    def is_legal(lowered: Column) -> Column:
        return any_of(lowered.contains(term) for term in terms)

    def identify(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
        normalised = F.replace(words, F.lit("licenc"), F.lit("licens"))
        return let(normalised, lambda each: _match_patterns_in_sentence(each, known))

    def identify_all(lowered: Column) -> Column:
        legal = F.filter(F.split(lowered, _SENTENCE_END), is_legal)
        names = F.flatten(F.transform(legal, identify))
        return F.when(is_legal(lowered), names).otherwise(string_array_lit([]))

    return let(F.lower(text), identify_all)


def _match_patterns_in_sentence(
    sentence: Column, known: Sequence[SentencePattern]
) -> Column:
    """The known sentences within one, in order. Clauses without full stops run together."""

    def in_order(places: Column) -> Column:
        found = F.array_sort(F.array_distinct(F.array_remove(places, 0)))
        names = string_array_lit(each.name for each in known)
        named = F.transform(
            found,
            lambda p: F.element_at(names, F.array_position(places, p).cast("int")),
        )
        return F.when(F.size(found) > 0, named).otherwise(string_array_lit([UNKNOWN]))

    places = (
        F.regexp_instr(sentence, F.lit(rf"\b(?:{each.pattern})\b")) for each in known
    )
    return let(F.array(*places), in_order)


def _match_rules(names: Column, rules: Sequence[Rule]) -> Column:
    """The numbers of the rules that fit. Each in turn replaces its sentences by ``#number``."""

    def pattern(sentences: Sequence[str]) -> str:
        return "".join(
            f"(?:<{re.escape(name.rstrip('?'))}>)" + "?" * name.endswith("?")
            for name in sentences
        )

    steps = [
        {
            "pattern": f"(?:{pattern(PREAMBLE)})?{pattern(rule.sentences)}",
            "mark": f"#{number}",
        }
        for number, rule in enumerate(rules)
    ]
    rewritten = F.aggregate(
        complex_lit(steps, "array<struct<pattern: string, mark: string>>"),
        F.concat(F.lit("<"), F.array_join(names, "><"), F.lit(">")),
        lambda text, step: F.regexp_replace(text, step["pattern"], step["mark"]),
    )
    marks = F.regexp_extract_all(
        F.when(F.size(names) > 0, rewritten).otherwise(""), F.lit(r"#(\d+)")
    )
    return marks.cast("array<int>")
