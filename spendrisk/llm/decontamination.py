"""Detect benchmark contamination in documents, including copies with substituted numbers, names and units.

Documents and benchmark items are converted to templates with typed placeholders for those tokens,
then joined on sliding-window hashes. A match counts only if its slots are filled consistently: item
values must map one-to-one to document values. Only built-in expressions are used. The corpus is
scanned once, and only windows that pass a Bloom filter are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spendrisk.functions.numeric import flag
from spendrisk.llm.expressions import (
    DOC_ID,
    TEXT,
    transform_by_key,
    expand_struct,
    find_all,
    let,
    row_key,
    text_or_empty,
)
from spendrisk.llm.graph import skew_join
from spendrisk.runtime import stage
from spendrisk.scaling.joins import Lookup

ITEM_ID = "item_id"

# Vocabulary for each slot type. Numerals also count as numbers, and mixed-case words count as names.
SLOT_WORDS = {
    "<number>": """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million billion dozen""".split(),
    "<unit>": """$ € £ ¥ % ° percent degree degrees cent cents dollar dollars euro euros
        mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
        yard yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons
        ml liter liters litre litres cup cups gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years""".split(),
    "<pronoun>": "he she him her his hers himself herself".split(),
}

_NAME_PLACEHOLDER = "<name>"
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[$€£¥%°]"
# Maximum Bloom filter size in 64-bit words, regardless of benchmark size.
_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. A document leaks an item if the match reaches ``min_tokens`` or ``min_coverage``.

    A match with fewer than ``min_literals`` literal (non-slot) tokens across its windows is too generic
    as a template and must be verbatim. An item shorter than ``window`` forms a single window. Items
    shorter than ``min_item_tokens`` are skipped because they could occur in any text.
    """

    window: int = 8
    min_literals: int = 4
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and leaked item, with the match size, token span and changed slot count.

    Matching ignores case and punctuation. Null and empty texts never match, and long texts are not
    truncated. Items with identical tokens are reported under the smallest id. Duplicate rows are
    reported once, under one ``key``, and rows with a null id are processed normally. Extra columns
    are ignored, and the result is empty if either input is empty.
    """
    index = stage(_build_benchmark_index(benchmark, config), "benchmark-windows")
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        config.window
    ]
    windows = _apply_bloom_filter(_hash_document_windows(docs, widths), index).select(
        "key",
        DOC_ID,
        "at",
        "window",
        *(
            _slice_window(name, config.window).alias(name)
            for name in ("words", "kinds")
        ),
    )
    tokens = _find_consistent_tokens(skew_join(windows, index, "window"), config)
    matched_count = col("matched_tokens")
    coverage = col("matched_tokens") / col("item_tokens")
    return (
        tokens.groupBy("key", DOC_ID, ITEM_ID, "item_tokens")
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            F.min(col("place") + col("shift")).alias("first_token"),
            F.max(col("place") + col("shift")).alias("last_token"),
            size(
                collect_set(when(col("word") != col("item_word"), col("place")))
            ).alias("changed_slots"),
        )
        .filter(
            (matched_count >= config.min_tokens) | (coverage >= config.min_coverage)
        )
        .withColumn("coverage", coverage)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate the ``find_leaks`` results for every row of ``docs``, including uncontaminated rows."""
    summaries = (
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(
            count("*").alias("n_items"),
            F.sum("matched_tokens").alias("matched_tokens"),
            F.sum("changed_slots").alias("changed_slots"),
            F.max("coverage").alias("max_coverage"),
        )
    )
    joined = Lookup(stage(summaries, "leaks"), "key").join(
        docs.select(DOC_ID, row_key(TEXT).alias("key"))
    )
    metric_cols = (coalesce(name, lit(0)).alias(name) for name in summaries.columns[1:])
    return joined.select(
        DOC_ID, col("n_items").isNotNull().alias("contaminated"), *metric_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns."""
    contaminated_keys = stage(
        find_leaks(docs, benchmark, config).select("key").distinct(), "leaks"
    )
    return transform_by_key(
        docs, row_key(TEXT), partial(Lookup(contaminated_keys, "key").join, how="anti")
    )


def _normalize_tokens() -> Column:
    """Select ``words`` (the lowercased tokens) and ``kinds`` (each token's placeholder, or null)."""

    def classify_token(token: Column, word: Column) -> Column:
        placeholder = coalesce(
            *(when(word.isin(words), name) for name, words in SLOT_WORDS.items())
        )
        return (
            when(
                word.isin([word for words in SLOT_WORDS.values() for word in words]),
                placeholder,
            )
            .when(word < ":", "<number>")
            .when((token != word) & (token != upper(token)), _NAME_PLACEHOLDER)
        )

    def build_struct(tokens: Column, words: Column) -> Column:
        return struct(
            words.alias("words"), zip_with(tokens, words, classify_token).alias("kinds")
        )

    tokens = find_all(text_or_empty(), _TOKEN_PATTERN)
    return expand_struct(
        let(tokens, lambda raw: let(transform(raw, lower), partial(build_struct, raw)))
    )


def _window_elements(col_name: str, width: int) -> list[Column]:
    """Return ``width`` array elements starting at ``at``. Out-of-bounds elements are null, which hashing skips."""
    return [get(col_name, col("at") + offset) for offset in range(width)]


def _slice_window(col_name: str, width: int) -> Column:
    return F.slice(col_name, col("at") + 1, width)


def _hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def _has_min_literals(slot_types: Column, config: MatchConfig) -> Column:
    return size(F.filter(slot_types, isnull)) >= config.min_literals


def _build_template(words: Column, slot_types: Column, config: MatchConfig) -> Column:
    """Replace an item's slot tokens with placeholders, unless too few literal tokens would remain."""
    template = zip_with(
        slot_types, words, lambda slot_type, word: coalesce(slot_type, word)
    )
    return when(_has_min_literals(slot_types, config), template).otherwise(words)


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Hash each item window as a template, as a template without name slots (for single-case text), and verbatim."""
    items = (
        benchmark.select(ITEM_ID, _normalize_tokens())
        .groupBy("words", "kinds")
        .agg(F.min(ITEM_ID).alias(ITEM_ID))
        .withColumns(
            {
                "item_tokens": size("words"),
                "width": least(size("words"), lit(config.window)),
            }
        )
        .filter(col("item_tokens") >= config.min_item_tokens)
    )
    words, slot_types = col("words"), col("kinds")
    non_name_types = transform(
        slot_types, lambda slot_type: when(slot_type != _NAME_PLACEHOLDER, slot_type)
    )
    templates = {
        "typed": _build_template(words, slot_types, config),
        "nameless": _build_template(words, non_name_types, config),
    }
    items = items.withColumns(templates)
    hashes = array(
        *(
            xxhash64(_hash_tokens(_slice_window(variant, config.window)))
            for variant in (*templates, "words")
        )
    )
    return items.withColumn(
        "at", explode(sequence(lit(0), col("item_tokens") - col("width")))
    ).select(
        ITEM_ID,
        "item_tokens",
        "width",
        col("at").alias("item_at"),
        _slice_window("words", config.window).alias("item_words"),
        explode(array_distinct(hashes)).alias("window"),
    )


def _hash_document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash each window verbatim, since any word may be capitalised, and also as a template if it has slots.

    Each token is hashed once and reused across the windows that contain it.
    """
    template_hashes = zip_with(
        "kinds",
        "verbatim",
        lambda slot, word: when(slot.isNull(), word).otherwise(xxhash64(slot)),
    )
    hash_cols, variants = {}, []
    for width in widths:
        hash_cols |= {
            f"{name}_{width}": xxhash64(*_window_elements(name, width))
            for name in ("verbatim", "template")
        }
        verbatim = col(f"verbatim_{width}")
        template = col(f"template_{width}")
        variants += [verbatim, when(template != verbatim, template)]
    return (
        docs.select(DOC_ID, TEXT, row_key(TEXT).alias("key"))
        .select(DOC_ID, "key", _normalize_tokens())
        .withColumn("verbatim", _hash_tokens(col("words")))
        .withColumn("template", template_hashes)
        .select("*", posexplode("verbatim").alias("at", "first_word"))
        .withColumns(hash_cols)
        .withColumn("window", explode(array(*variants)))
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Keep every window present in the index, plus a few false positives."""
    word_index = (
        shiftright("window", 6).bitwiseAND(_FILTER_WORDS - 1).alias("filter_word")
    )
    mask = call_function(
        "shiftleft", lit(1).cast("long"), col("window").bitwiseAND(63).cast("int")
    )
    bloom_filter = broadcast(index.groupBy(word_index).agg(bit_or(mask).alias("bits")))
    return (
        windows.select("*", word_index)
        .join(bloom_filter, "filter_word")
        .filter(mask.bitwiseAND(col("bits")) != 0)
    )


def _find_consistent_tokens(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the matched tokens of alignments whose item and document slot values map (nearly) one-to-one.

    An alignment groups the hits for one item at one ``shift``, so its size is bounded by the item's length.
    It needs ``min_literals`` literal tokens in total. If the full alignment fails, its verbatim windows and
    those with enough literals are checked alone, so unrelated slots next to a copy do not mask the match.
    """

    def build_token(item_word: Column, offset: Column) -> Column:
        return struct(
            (col("item_at") + offset).alias("place"),
            get("kinds", offset).alias("kind"),
            item_word.alias("item_word"),
            get("words", offset).alias("word"),
        )

    def meets_min_consistency(slots: Column) -> Column:
        def count_distinct(*fields: str) -> Column:
            values = transform(
                slots, lambda slot: concat_ws(" ", *map(slot.getField, fields))
            )
            return size(array_distinct(values))

        conflicts = (
            2 * count_distinct("item_word", "word")
            - count_distinct("item_word")
            - count_distinct("word")
        )
        return size(slots) - conflicts >= size(slots) * config.min_consistency

    def is_consistent(tokens: Column) -> Column:
        return let(
            F.filter(tokens, lambda token: token.kind.isNotNull()),
            meets_min_consistency,
        )

    words, slot_types = (F.slice(name, 1, col("width")) for name in ("words", "kinds"))
    full, fallback = col("whole"), col("firm")
    accepted = when(
        _has_min_literals(full.kind, config) & is_consistent(full), full
    ).when(is_consistent(fallback), fallback)
    return (
        hits.withColumn(
            "is_firm",
            (words == col("item_words")) | _has_min_literals(slot_types, config),
        )
        .withColumn("token", explode(transform("item_words", build_token)))
        .groupBy(
            "key",
            DOC_ID,
            ITEM_ID,
            "item_tokens",
            (col("at") - col("item_at")).alias("shift"),
        )
        .agg(
            collect_set("token").alias("whole"),
            collect_set(when(col("is_firm"), col("token"))).alias("firm"),
        )
        .select("key", DOC_ID, ITEM_ID, "item_tokens", "shift", inline(accepted))
    )
