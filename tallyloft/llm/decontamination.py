"""Finding benchmark items in documents, also with other numbers, names and units filled in.

Both sides are reduced to windows of template tokens (:mod:`templates`) and joined by their hashes.
The windows that line up form a passage. It is a leak if enough of it is the item word for word, or
if it covers most of the item's template and fills the slots consistently: wherever the item repeats
a value the passage repeats its own, and different names stay different. Slots alone would match any
table, so such a passage must also have half a window's worth of the item's own words.

A Bloom filter of bounded size keeps nearly all windows of clean text out of the join. With a very
large benchmark it lets more through, which costs time and changes no result.

A stock window, one that many items share, would pair all of them with every document that has it.
So it is looked up only for an item that the document already meets in some other window. What items
have in stock, such as an instruction or a whole template, also stands as one item of its own.
A blank window, in which every token is an open slot, is likewise looked up only after another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm import arrays, characters, tasks
from tallyloft.llm.templates import FORMS, NAME, WORD, Tokens
from tallyloft.operators.joins import lookup_join

FILTER_BITS_PER_WINDOW = 128
MOST_FILTER_BITS = 1 << 28
FILTER_PROBES = 4
# Maximum number of tokens inserted or deleted at one position before a passage is split in two.
MAX_ALIGNMENT_DRIFT = 4
# A window shared by more than this many items is treated as boilerplate.
STOCK_ITEMS = 16

_WINDOW_COLUMNS = (
    "key BIGINT, position BIGINT, tokens BIGINT, start BIGINT, end BIGINT, "
    "slots BIGINT, values ARRAY<BIGINT>, kinds ARRAY<TINYINT>"
)
# Selects window start positions, given the tokens, the window width and the key at each position.
_WindowSelector = Callable[[Tokens, int, np.ndarray], np.ndarray]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
    min_chars: int = 10,
) -> DataFrame:
    """Find passages in ``docs`` that leak an item of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` in code points, the ``coverage`` of the
    item, and whether the passage is ``reparameterised``. Matching windows must cover at least
    ``min_tokens`` of the item, or all of a shorter item. Template-only matches must also reach
    ``min_coverage``. Case, punctuation and whitespace are ignored.

    An item with fewer than ``window`` tokens is matched as a whole, provided its tokens total at
    least ``min_chars`` characters, since an item such as "yes" occurs in clean text by chance.

    Null texts and texts with no tokens never match. Texts of any length and script are scanned in
    full. Identical items are deduplicated to their smallest id, and a passage shared by many items
    is reported once, under the shortest item. Documents with a null id are dropped, and rows with
    the same id are evaluated together. Other columns are ignored.
    """
    item_windows = _item_windows(benchmark, window, min_chars)
    with storage.materialized(item_windows, "item-windows") as unflagged:
        items = storage.materialize(_with_boilerplate_flag(unflagged), "benchmark")
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    widths = items.agg(F.collect_set(F.size("kinds"))).first()[0] or [window]

    def select_candidates(tokens: Tokens, width: int, keys: np.ndarray) -> np.ndarray:
        return _probe_bloom_filter(bloom_filter.value, keys)

    windows = tasks.map_texts(
        tasks.select_id_and_text(docs),
        lambda rows: _extract_windows(rows, widths, select_candidates),
        f"doc_id BIGINT, {_WINDOW_COLUMNS}",
    )
    candidates = storage.materialize(windows.drop("slots", "kinds"), "suspects")
    hits = _match_windows(
        candidates, items, _boilerplate_items(items.filter("stock"), min_tokens)
    )

    min_covered = F.least(F.lit(min_tokens), "item_tokens")
    is_template = F.col("covered") >= F.greatest(
        min_covered, min_coverage * F.col("item_tokens")
    )
    has_words = 2 * F.col("words") >= window
    return (
        _aggregate_passages(hits)
        .filter(
            (F.col("verbatim") >= min_covered)
            | (is_template & has_words & F.col("consistent"))
        )
        .select(
            *("doc_id", "item_id", "start", "end"),
            (F.col("covered") / F.col("item_tokens")).alias("coverage"),
            (F.col("verbatim") < F.col("covered")).alias("reparameterised"),
        )
        .distinct()
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_leaks`` and the maximum ``coverage`` for each row with an id."""
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_leaks"), F.max("coverage").alias("coverage")
    )
    report = tasks.select_id_and_text(docs).join(leak_stats, "doc_id", "left").fillna(0)
    contaminated = (F.col("n_leaks") > 0).alias("contaminated")
    return report.select("doc_id", contaminated, "n_leaks", "coverage")


def _item_windows(benchmark: DataFrame, window: int, min_chars: int) -> DataFrame:
    """Extract item windows in every template form. Items shorter than ``window`` are kept whole."""

    def select_windows(tokens: Tokens, width: int, keys: np.ndarray) -> np.ndarray:
        if width == window:
            return np.arange(len(keys))
        is_long_enough = tokens.text_lengths() >= min_chars
        return tokens.bounds[:-1][(np.diff(tokens.bounds) == width) & is_long_enough]

    items = (
        benchmark.groupBy(F.col("text").cast("string").alias("text"))
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .select(F.xxhash64("text").alias("item"), "item_id", "text")
    )
    schema = f"item BIGINT, item_id BIGINT, {_WINDOW_COLUMNS}"
    widths = range(1, window + 1)
    windows = tasks.map_texts(
        items, lambda rows: _extract_windows(rows, widths, select_windows), schema
    )
    # Drop forms of a short item that retain too few literal words to qualify as a leak.
    has_words = 2 * (F.col("tokens") - F.col("slots")) >= window
    return windows.filter(
        (F.col("tokens") >= window) | (F.col("slots") == 0) | has_words
    )


def _with_boilerplate_flag(windows: DataFrame) -> DataFrame:
    item_counts = windows.groupBy("key").agg(F.count_distinct("item").alias("holders"))
    joined = lookup_join(
        windows, item_counts.filter(F.col("holders") > STOCK_ITEMS), "key", "left"
    )
    return joined.withColumn("stock", F.isnotnull("holders")).drop("holders")


def _boilerplate_items(boilerplate: DataFrame, min_tokens: int) -> DataFrame:
    """Build synthetic items from ``boilerplate`` windows that cover enough tokens to be a leak.

    Items with the same boilerplate layout and pattern of repeated values match the same passages.
    The shortest reaches the leak threshold most easily, so it represents the group.
    """
    offset = F.col("position") - F.min("position").over(Window.partitionBy("item"))
    first_use = F.min("place").over(Window.partitionBy("item", "value"))
    fingerprint = F.xxhash64("offset", "key", "kinds", "place", "first_use")
    shortest_items = (
        boilerplate.withColumn("offset", offset)
        .select("*", F.posexplode("values").alias("at", "value"))
        .withColumn("place", F.col("offset") + F.col("at"))
        .withColumn("first_use", first_use)
        .groupBy("item", "item_id", "tokens")
        .agg(
            F.bit_xor(fingerprint).alias("shape"),
            F.count_distinct("place").alias("covered"),
        )
        .filter(F.col("covered") >= F.least(F.lit(min_tokens), "tokens"))
        .groupBy("shape")
        .agg(F.min_by("item", F.struct("tokens", "item_id", "item")).alias("item"))
    )
    return boilerplate.join(shortest_items, "item", "semi").withColumn(
        "item", F.xxhash64("item")
    )


def _match_windows(
    windows: DataFrame, items: DataFrame, boilerplate_items: DataFrame
) -> DataFrame:
    """Join document ``windows`` to their matching item windows."""
    item_cols = [
        F.col(name).alias(f"item_{name}") for name in ("position", "tokens", "values")
    ]
    items = items.unionByName(boilerplate_items.withColumn("stock", F.lit(False)))
    is_common = F.col("stock") | (F.col("slots") == F.size("kinds"))
    selective, common = (
        items.filter(condition).select(
            "key", "item", "item_id", "slots", "kinds", *item_cols
        )
        for condition in (~is_common, is_common)
    )
    hits = windows.join(selective, "key")
    matched_pairs = hits.select("doc_id", "item").distinct()
    return hits.unionByName(
        matched_pairs.join(common, "item").join(windows, ["doc_id", "key"])
    )


def _extract_windows(
    rows: pa.RecordBatch, widths: Sequence[int], selector: _WindowSelector
) -> pa.RecordBatch:
    """Explode ``rows`` into one row per distinct selected window and key, dropping ``text``."""
    tokens = Tokens.of(characters.decode_texts(rows["text"]))
    return pa.concat_batches(
        [_extract_windows_of_width(rows, tokens, width, selector) for width in widths]
    )


def _extract_windows_of_width(
    rows: pa.RecordBatch, tokens: Tokens, width: int, selector: _WindowSelector
) -> pa.RecordBatch:
    selected = []
    for form in FORMS:
        keys = tokens.window_keys(form, width)
        positions = selector(tokens, width, keys)
        slots = np.isin(tokens.kinds[positions[:, None] + np.arange(width)], form).sum(
            axis=1
        )
        selected.append((positions, keys[positions], slots))
    positions, keys, slots = map(np.concatenate, zip(*selected))
    row_ids = np.searchsorted(tokens.bounds, positions, side="right") - 1
    indices = arrays.factorize_keys(positions, keys)[0]
    indices = indices[positions[indices] + width <= tokens.bounds[row_ids[indices] + 1]]
    positions, keys, row_ids = positions[indices], keys[indices], row_ids[indices]

    token_indices = (positions[:, None] + np.arange(width)).ravel()
    offsets = np.arange(0, len(token_indices) + 1, width, dtype=np.int32)
    columns = {
        name: rows[name].take(row_ids) for name in rows.column_names if name != "text"
    } | {
        "key": keys.view(np.int64),
        "position": positions - tokens.bounds[row_ids],
        "tokens": np.diff(tokens.bounds)[row_ids],
        "start": tokens.starts[positions],
        "end": tokens.ends[positions + width - 1],
        "slots": slots[indices],
        "values": pa.ListArray.from_arrays(
            offsets, tokens.values[token_indices].view(np.int64)
        ),
        "kinds": pa.ListArray.from_arrays(offsets, tokens.kinds[token_indices]),
    }
    return pa.record_batch(columns)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    size = min(
        1 << (FILTER_BITS_PER_WINDOW * (windows.count() + 1)).bit_length(),
        MOST_FILTER_BITS,
    )
    low = F.col("key").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("key", 32)
    probes = F.array(*((low + probe * high) % size for probe in range(FILTER_PROBES)))
    nonzero_words = (
        windows.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(size // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _probe_bloom_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the ``keys`` that pass the Bloom filter."""
    indices = np.arange(len(keys))
    for probe in range(FILTER_PROBES):
        bit = (keys + np.uint64(probe) * (keys >> 32)).view(np.int64) & 8 * len(
            bits
        ) - 1
        passed = np.flatnonzero(
            bits.take(bit >> 3) >> (bit & 7).astype(np.uint8) & 1 == 1
        )
        indices, keys = indices[passed], keys[passed]
    return indices


def _align_hits(hits: DataFrame) -> DataFrame:
    """Assign each hit a ``passage`` number based on its implied item start (``origin``).

    In a list of values, a window made mostly of slots also matches at nearby offsets, where it
    would bind the wrong values. Only the origin supported by the most windows is kept for it.
    """
    pair_keys = ("doc_id", "item")
    by_origin = Window.partitionBy(*pair_keys).orderBy("origin")
    is_new_passage = (
        F.col("origin") - F.lag("origin").over(by_origin) > MAX_ALIGNMENT_DRIFT
    )
    support = F.struct(
        F.count("*").over(Window.partitionBy(*pair_keys, "origin")), "origin"
    )

    def should_keep(*position_cols: str) -> Column:
        max_support = F.max("support").over(
            Window.partitionBy(*pair_keys, *position_cols)
        )
        return (2 * F.col("slots") <= F.size("kinds")) | (
            F.col("support") == max_support
        )

    return (
        hits.repartition(*pair_keys)
        .withColumn("origin", F.col("position") - F.col("item_position"))
        .withColumn("support", support)
        .withColumn("prevails", should_keep("position"))
        .filter("prevails")
        .withColumn("apart", is_new_passage)
        .withColumn("passage", F.count_if("apart").over(by_origin))
        .withColumn("prevails", should_keep("passage", "item_position"))
        .filter("prevails")
    )


def _aggregate_passages(hits: DataFrame) -> DataFrame:
    """Group hits into passages and compute coverage, literal word count and slot consistency."""
    positions = F.sequence(
        "item_position", F.col("item_position") + F.size("kinds") - 1
    )
    bindings = F.zip_with("item_values", "values", lambda x, y: F.xxhash64(x, y))

    def count_unique(array_col: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(array_col))))

    def count_slot_values(values: Column | str) -> Column:
        return count_unique(F.filter(values, lambda _, i: F.col("kinds")[i] != WORD))

    def count_name_values(values: Column | str) -> Column:
        return count_unique(F.filter(values, lambda _, i: F.col("kinds")[i] == NAME))

    def is_literal_match(_: Column, i: Column) -> Column:
        is_equal = F.col("values")[i] == F.col("item_values")[i]
        return is_equal & F.col("kinds")[i].isin(WORD, NAME)

    slots_are_consistent = count_slot_values(bindings) == count_slot_values(
        "item_values"
    )
    names_are_distinct = count_name_values(bindings) == count_name_values("values")
    return (
        _align_hits(hits)
        .groupBy("doc_id", "item", "passage", "item_id", "item_tokens")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count_unique(positions).alias("covered"),
            count_unique(
                F.when(F.col("values") == F.col("item_values"), positions)
            ).alias("verbatim"),
            count_unique(F.filter(positions, is_literal_match)).alias("words"),
            (slots_are_consistent & names_are_distinct).alias("consistent"),
        )
    )
