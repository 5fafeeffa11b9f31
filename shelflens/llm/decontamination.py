"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A document overlaps a benchmark item if some ``window`` consecutive tokens of both match in all but
``substitutions`` positions. A shorter item uses its own length as the window and allows the same fraction of
substitutions, rounded down. Tokens are lower-cased runs of letters, marks and digits.

A mask such as ``##-#--##`` hashes the tokens at its ``#`` positions and ignores the others (Ma et al.,
"PatternHunter", 2002). Each window length has its own mask family, validated to be lossless: for any placement of the
substitutions, some mask avoids them all, so every overlap produces a hit. Documents are hashed with the families that
the benchmark needs. Documents and items are joined on these hashes, and each hit is verified by comparing the
surrounding tokens.

The texts are scanned once and never shuffled. A bounded-size Bloom filter of the benchmark's hashes discards nearly
all document hashes map-side; the rest enter the join with only a few context tokens.

Only built-in Spark functions are used. Documents are never compared with each other, only with items, so the cost
of a frequently quoted passage is linear in the number of documents that quote it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from shelflens.functions.columns import named_columns
from shelflens.llm.corpus import read_corpus, select_texts, exclude_ids
from shelflens.operators.joins import salted_join, prepare_for_skew_join

MAX_BROADCAST_BYTES = 64 << 20
BLOOM_FILTER_WORDS = (
    1 << 22
)  # 64-bit words; enough for the seeds of about ten million benchmark tokens

_TOKENS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
_SEED_BYTES = 64  # size of one seed in a hash table
_BLOOM_WORD_EXPR = f"seed & {BLOOM_FILTER_WORDS - 1}"
_BLOOM_BITS_EXPR = " | ".join(
    f"shiftleft(1L, INT(shiftright(seed, {shift}) & 63))" for shift in (46, 52, 58)
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the ``masks`` used to detect overlaps in a full-length window."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#-#####", "###---##-#")

    def __post_init__(self) -> None:
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(
                f"the masks miss a window with substitutions at {list(uncovered)}"
            )

    def masks_for(self, span: int) -> tuple[str, ...]:
        """Return the mask family for windows of ``span`` tokens.

        Below ``window``, this is the lossless mask that hashes the most tokens. The candidates are a contiguous mask
        short enough to fit between any substitutions, and longer masks with evenly spaced gaps, which can be shifted
        until a gap aligns with the substitution.
        """
        if span >= self.window:
            return self.masks
        max_substitutions = span * self.substitutions // self.window
        gapped = [("#" * run_length + "-") * span for run_length in range(1, span)]
        masks = [
            "#" * (span // (max_substitutions + 1)),
            *(mask[: span - mask.index("-")].strip("-") for mask in gapped),
        ]
        lossless = [
            mask
            for mask in masks
            if _find_uncovered_substitutions([mask], span, max_substitutions) is None
        ]
        return (max(lossless, key=lambda mask: mask.count("#")),)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document, benchmark item and alignment at which the two overlap.

    ``benchmark`` has ``item_id`` and ``text``. The overlap runs from the first to the last matching token of the
    qualifying windows: ``length`` tokens from ``doc_start`` and ``item_start``. ``substituted`` counts the tokens in
    that range that match in no qualifying window. An item without tokens overlaps nothing; a single-token item overlaps
    every document containing that token, so filter out items that are too short to indicate leakage. Duplicate rows on
    either side count once, and rows that share a ``doc_id`` are treated as one document. The benchmark is broadcast
    only if its estimated size, including seeds, is at most ``max_broadcast_bytes``.
    """
    seeds = seeds or SpacedSeeds()
    items = (
        benchmark.selectExpr("item_id", f"{_TOKENS_EXPR} AS tokens")
        .filter("size(tokens) > 0")
        .distinct()
    )
    items = items.select(
        "*",
        *named_columns(
            item="xxhash64(item_id, tokens)",
            span=f"least(size(tokens), {seeds.window})",
        ),
    )
    item_bytes = f"octet_length(array_join(tokens, '')) + BIGINT(size(tokens)) * {len(seeds.masks) * _SEED_BYTES}"
    total_bytes, spans = items.selectExpr(
        f"coalesce(sum({item_bytes}), 0)", "collect_set(span)"
    ).first()
    masks = [
        (span, mask)
        for span in sorted(spans or [seeds.window])
        for mask in seeds.masks_for(span)
    ]
    item_seeds = _hash_seeds(items, masks, own_span="span").selectExpr(
        "seed", "item", "place AS item_place"
    )
    hits = _find_candidate_hits(select_texts(docs), item_seeds, masks)
    if total_bytes <= max_broadcast_bytes:
        hits = hits.join(broadcast(item_seeds), "seed").join(broadcast(items), "item")
    else:
        hits = salted_join(hits, item_seeds, ["seed"]).join(
            prepare_for_skew_join(items), "item"
        )
    aggregations = named_columns(
        first="min(agreeing)", last="max(agreeing)", equal="count(DISTINCT agreeing)"
    )
    overlaps = (
        _verify_hits(hits, seeds)
        .groupBy("doc_id", "item_id", "item", "shift")
        .agg(*aggregations)
    )
    return overlaps.selectExpr(
        "doc_id",
        "item_id",
        "first + shift AS doc_start",
        "first AS item_start",
        "last - first + 1 AS length",
        "INT(last - first + 1 - equal) AS substituted",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count, smallest matched item id and longest overlap."""
    aggregations = named_columns(
        n_items="count(DISTINCT item_id)",
        first_item_id="min(item_id)",
        longest="max(length)",
    )
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    joined = select_texts(docs).select("doc_id").join(overlap_stats, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "longest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "first_item_id",
        "coalesce(longest, 0) AS overlap_tokens",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Rows that share a ``doc_id`` are kept or dropped together."""
    return exclude_ids(docs, find_benchmark_overlaps(docs, benchmark, seeds))


def _hashed_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


def _find_uncovered_substitutions(
    masks: Sequence[str], span: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions in a window that no mask can avoid, or ``None`` if the masks are lossless."""
    placements = [
        {start + offset for offset in _hashed_positions(mask)}
        for mask in masks
        for start in range(span - len(mask) + 1)
    ]
    for positions in combinations(range(span), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None


def _hash_seeds(
    df: DataFrame, masks: Sequence[tuple[int, str]], own_span: str | None = None
) -> DataFrame:
    """Explode each row into one ``seed`` hash per mask and position (``place``) in ``tokens`` where the mask fits.

    ``masks`` holds ``(span, mask)`` pairs. If ``own_span`` names a column, each row uses only the masks for that span.
    """
    hashes = [
        f"IF(place + {len(mask)} <= size(tokens) AND {own_span or span} = {span}, "
        f"xxhash64({mask_index}, {', '.join(f'tokens[place + {offset}]' for offset in _hashed_positions(mask))}), NULL)"
        for mask_index, (span, mask) in enumerate(masks)
    ]
    # Use an outer explode: with a plain one, Spark would tokenize the text a second time to check for empty arrays.
    exploded = df.selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
    return exploded.selectExpr(
        "*", f"stack({len(hashes)}, {', '.join(hashes)}) AS seed"
    ).filter("seed IS NOT NULL")


def _find_candidate_hits(
    texts: DataFrame, item_seeds: DataFrame, masks: Sequence[tuple[int, str]]
) -> DataFrame:
    """Return document seeds that pass the Bloom filter, with context tokens (``around``) beginning at ``start``."""
    bloom = item_seeds.groupBy(*named_columns(word=_BLOOM_WORD_EXPR)).agg(
        *named_columns(bits=f"bit_or({_BLOOM_BITS_EXPR})")
    )
    might_contain = expr(
        f"word = ({_BLOOM_WORD_EXPR}) AND (~bits & ({_BLOOM_BITS_EXPR})) = 0"
    )
    doc_seeds = _hash_seeds(
        texts.selectExpr("doc_id", f"{_TOKENS_EXPR} AS tokens"), masks
    )
    # The context begins at the earliest start of a window that contains the hit's entire mask.
    start = f"greatest(place - {max(span - len(mask) for span, mask in masks)}, 0)"
    max_span = max(masks)[0]
    context = named_columns(
        start=start, around=f"slice(tokens, {start} + 1, place - {start} + {max_span})"
    )
    return doc_seeds.join(broadcast(bloom), might_contain, "left_semi").select(
        "doc_id", "place", "seed", *context
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per matching token position (``agreeing``, relative to the item) in a hit's qualifying windows."""
    bounds = named_columns(
        shift="place - item_place",
        low="greatest(item_place - place + start, 0)",
        high="least(item_place - place + start + size(around), size(tokens))",
        tolerated=f"span * {seeds.substitutions} DIV {seeds.window}",
    )
    mismatches = (
        "filter(sequence(low, high - 1), n -> tokens[n] <> around[n + shift - start])"
    )
    within_tolerance = (
        "size(filter(differing, n -> n >= first AND n < first + span)) <= tolerated"
    )
    covered_positions = "sequence(array_min(windows), array_max(windows) + span - 1)"
    return (
        hits.select("*", *bounds)
        .filter("high - low >= span")
        .withColumn("differing", expr(mismatches))
        .withColumn(
            "windows",
            expr(f"filter(sequence(low, high - span), first -> {within_tolerance})"),
        )
        .withColumn(
            "agreeing", expr(f"explode(array_except({covered_positions}, differing))")
        )
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents matching 13 tokens of a benchmark item, or all of a shorter one, with up to 2 in 13 substituted."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
