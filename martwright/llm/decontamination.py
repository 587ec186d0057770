"""Detect benchmark contamination, including variants with different numbers, names and units.

Each text is normalised to a template: its lower-cased words, with a typed placeholder in the *slot*
of each number, name and unit. Sliding windows over the document and benchmark templates are joined
on their hash. Matches with the same offset between document and item form an alignment. An
alignment is a leak if it is long enough and its substitutions are consistent: each value in the
item must map to a single value in the document, and distinct names must remain distinct.
Implemented entirely with column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.rows import DOCUMENT_KEY, document_key, let, unwrap_rows, wrap_rows
from martwright.llm.runtime import store, stored
from martwright.operators.joins import lookup

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

# English number words, and common units of money, length, mass, volume, time and speed.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_NAMES = """dollar euro pound cent yen percent degree meter metre kilometer kilometre centimeter
    centimetre millimeter millimetre mile yard gram kilogram milligram ton tonne ounce liter litre
    milliliter millilitre gallon pint cup second minute hour day week month year""".split()
UNIT_SYMBOLS = (
    "$ € £ ¥ % ° km cm mm ft foot feet inch inches kg mg lb lbs oz ml mph kph".split()
)
UNITS = (*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS)

# Maximum number of 8-byte window hashes to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_WINDOWS = 4_000_000

_WINDOWS_PER_CHUNK = 256
_WORD = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[$€£¥%°]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection.

    A ``window`` of words is eligible if at most half of them are slots, or if it matches verbatim.
    An alignment must cover ``min_words``, or the whole item if that is shorter. It may have up to
    ``max_conflicts`` inconsistent slots; this limit does not apply if verbatim matches alone
    reach the required length.
    """

    window: int = 8
    min_words: int = 13
    max_conflicts: int = 0


@stored
def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per occurrence of a benchmark item's ``text`` in a document's ``text``.

    The output columns are ``doc_id``, the document key, ``item_id``, ``first_word`` (the start of
    the match), ``matched_words``, ``item_words`` and ``changed_slots`` (how many numbers, names and
    units differ). Punctuation and whitespace are ignored. Any capitalised word may be a name, so
    each item is also matched in lower case to cover all-lowercase and all-uppercase documents.

    Null texts, and texts or items shorter than one window, never match. Duplicate rows in either
    input count once, IDs may be null, and other columns are ignored.
    """
    items = store(_benchmark_windows(benchmark, matching.window))
    hashes = store(items.select("hash").distinct())
    windows = _explode_windows(
        documents.select("doc_id", *document_key(), "text"), matching.window
    )
    if hashes.count() <= MAX_BROADCAST_WINDOWS:
        matches = _slice_to_window(
            windows.join(F.broadcast(hashes), "hash"), matching.window
        )
    else:
        matches = lookup(
            _slice_to_window(windows, matching.window), hashes, ["hash"], "inner"
        )
    pairs = lookup(store(matches.drop("template")), items, ["hash"], "inner")
    return _filter_alignments(_aggregate_alignments(pairs), matching)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate every row of ``documents`` with the results of :func:`find_leaks`.

    Adds or overwrites ``contaminated``, ``item_ids`` (sorted) and ``reparameterised`` (true if any
    leak has different slot values from its benchmark item). An empty benchmark flags nothing, and
    an empty ``documents`` produces an empty result.
    """
    leaks = find_leaks(documents, benchmark, matching)
    flagged = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.bool_or(F.col("changed_slots") > 0).alias("changed"),
    )
    return unwrap_rows(
        lookup(wrap_rows(documents, *document_key()), store(flagged), DOCUMENT_KEY),
        contaminated=F.col("items").isNotNull(),
        item_ids=F.coalesce("items", F.array()),
        reparameterised=F.coalesce("changed", F.lit(False)),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`, leaving all other rows unchanged."""
    leak_keys = store(
        find_leaks(documents, benchmark, matching).select(*DOCUMENT_KEY).distinct()
    )
    return unwrap_rows(
        lookup(
            wrap_rows(documents, *document_key()), leak_keys, DOCUMENT_KEY, "left_anti"
        )
    )


def canonical_word(word: Column) -> Column:
    """Replace a number, name or unit with its placeholder, and lower-case any other word."""

    def to_token(lowered: Column) -> Column:
        is_number = F.ascii(word).between(ord("0"), ord("9")) | lowered.isin(
            NUMBER_WORDS
        )
        is_name = (lowered != word) & word.rlike(_CAPITALISED)
        placeholder = (
            F.when(is_number, NUMBER)
            .when(lowered.isin(*UNITS), UNIT)
            .when(is_name, NAME)
        )
        return placeholder.otherwise(lowered)

    return let(F.lower(word), to_token)


def _explode_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Explode ``text`` into one row per sliding window, with the ``hash`` of its template.

    Each row carries the ``words`` and ``template`` of a bounded chunk rather than the full text.
    The chunk starts at word index ``base``, and the window starts at ``offset`` within the chunk.
    """

    def split_into_chunks(words: Column) -> Column:
        def build_chunk(base: Column) -> Column:
            chunk = F.slice(words, base + 1, _WINDOWS_PER_CHUNK + window_size - 1)
            template = F.transform(chunk, canonical_word)
            return F.struct(
                base.alias("base"), chunk.alias("words"), template.alias("template")
            )

        max_start = F.size(words) - window_size
        bases = F.when(
            max_start >= 0, F.sequence(F.lit(0), max_start, F.lit(_WINDOWS_PER_CHUNK))
        )
        return F.transform(bases, build_chunk)

    words = F.regexp_extract_all("text", F.lit(_WORD), 0)
    chunks = texts.select("*", F.inline(let(words, split_into_chunks))).drop("text")
    offsets = F.explode(F.sequence(F.lit(0), F.size("template") - window_size))
    tokens = (F.get("template", F.col("offset") + i) for i in range(window_size))
    return chunks.withColumn("offset", offsets).withColumn("hash", F.xxhash64(*tokens))


def _slice_to_window(windows: DataFrame, size: int) -> DataFrame:
    """Slice ``words`` and ``template`` to the window and add its ``position`` in the text."""
    sliced = {
        name: F.slice(name, F.col("offset") + 1, size) for name in ("words", "template")
    }
    position = F.col("base") + F.col("offset")
    return windows.withColumns({**sliced, "position": position}).drop("base", "offset")


def _benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    case_variants = F.explode(F.array(F.col("text"), F.lower("text"))).alias("text")
    variants = benchmark.select("item_id", case_variants).distinct()
    metadata = {
        "form": F.xxhash64("text"),
        "item_words": F.regexp_count("text", F.lit(_WORD)),
    }
    windows = _slice_to_window(
        _explode_windows(variants.withColumns(metadata), size), size
    )
    return windows.withColumnsRenamed(
        {"position": "item_position", "words": "expected"}
    )


def _aggregate_alignments(pairs: DataFrame) -> DataFrame:
    """Group matching windows into alignments.

    Collects word pairs (``cells``) and verbatim match positions (``quoted``), deduplicated to at
    most one of each per word.
    """
    lowered = {
        name: F.transform(name, lambda word: F.lower(word))
        for name in ("words", "expected")
    }
    pairs = pairs.withColumns(lowered)
    is_exact = F.col("words") == F.col("expected")
    n_slots = F.size(F.filter("template", lambda token: token.isin(*PLACEHOLDERS)))
    cells = F.transform(
        "template",
        lambda token, i: F.struct(
            (F.col("position") + i).alias("place"),
            token.alias("entry"),
            F.get("expected", i).alias("expected"),
            F.get("words", i).alias("found"),
        ),
    )
    matches = pairs.filter(is_exact | (2 * n_slots <= F.size("template"))).withColumn(
        "cells", cells
    )
    shift = (F.col("position") - F.col("item_position")).alias("shift")

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    return matches.groupBy(
        "doc_id", *DOCUMENT_KEY, "item_id", "form", "item_words", shift
    ).agg(
        collect_union(F.col("cells")).alias("cells"),
        collect_union(F.when(is_exact, F.col("cells.place"))).alias("quoted"),
    )


def _filter_alignments(alignments: DataFrame, matching: MatchConfig) -> DataFrame:
    """Filter alignments by length and consistency, then merge each item's case variants."""

    def count_distinct(cells: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(cells, lambda c: F.array(*(c[f] for f in fields)))
            )
        )

    slots = F.filter("cells", lambda cell: cell["entry"].isin(*PLACEHOLDERS))
    names = F.filter("cells", lambda cell: cell["entry"] == NAME)
    value_conflicts = count_distinct(slots, "expected", "found") - count_distinct(
        slots, "expected"
    )
    name_collisions = count_distinct(names, "expected", "found") - count_distinct(
        names, "found"
    )
    is_consistent = value_conflicts + name_collisions <= matching.max_conflicts
    required_words = F.least(F.lit(matching.min_words), "item_words")
    is_variant = (F.size("cells") >= required_words) & is_consistent
    leaks = alignments.filter((F.size("quoted") >= required_words) | is_variant)

    n_changed = F.size(F.filter(slots, lambda cell: cell["expected"] != cell["found"]))
    occurrences = leaks.groupBy("doc_id", *DOCUMENT_KEY, "item_id", "shift").agg(
        F.min(F.array_min("cells.place")).alias("first_word"),
        F.max(F.size("cells")).alias("matched_words"),
        F.max("item_words").alias("item_words"),
        F.max(n_changed).alias("changed_slots"),
    )
    return occurrences.drop("shift")
