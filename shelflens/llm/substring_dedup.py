"""Remove passages that already occur in an earlier document, using seed-and-extend matching.

1. **Winnow.** In each window of ``min_words`` words, the ``anchor_words``-gram with the minimum hash is an anchor
   (Schleimer et al., "Winnowing", 2003). Identical windows select the same anchor, so no duplicate is missed.
2. **Seed.** Documents are joined on their anchors. The join uses only narrow rows, and most anchors occur once.
3. **Extend.** Each occurrence of a shared anchor emits a *segment*: the words of the windows that selected it.
   Segments are aligned with the earliest segment for their anchor, and the match is extended left and right, word
   by word. Segments that are not fully matched are aligned with the next earliest, and so on.
4. **Merge.** Matches of at least ``min_words`` words are merged into maximal duplicate spans and removed.

Hashes are only used to group candidate segments. Matching compares the actual words, so the result is exact.

The cost of a passage shared by many documents is linear in its number of copies. Step 3 first runs map-side, before
the shuffle, and resolves all but one copy per input slice. The remaining source of skew is an anchor with many
*distinct* segments. One in ``crowded`` segments is sampled by hash, so such an anchor almost certainly has a sampled
segment and is treated as a hot key. Its segments are split into single windows, each keyed by all of its words,
which spreads them across the cluster without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, regexp_replace, sha2, struct, trim

from shelflens.functions.columns import named_columns
from shelflens.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    find,
    build_struct_lists,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    value_counts,
)
from shelflens.llm.corpus import quoted_col, read_corpus, select_texts
from shelflens.llm.tasks import map_text_slices, slice_batches, make_text_udf
from shelflens.llm.words import WordBatch, hash_ngrams, mix64
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.sources.workspace import materialize_and_release_shuffles

# ``version`` distinguishes different texts with the same id. A segment has multiple ``starts`` if it repeats within
# its text, and ``lead`` is the number of words before its anchor.
_SEGMENTS_SCHEMA = "doc_id bigint, version int, length int, key bigint, lead int, words string, starts array<int>"
_MATCHES_SCHEMA = "doc_id bigint, version int, start int, length int"
_REMAINDER_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, repeats: array<struct<start: int, length: int>>>"

_ANCHOR_BITS = 48  # a hash collision only costs an extra comparison, and shorter hashes are cheaper to shuffle
_RESOLVE_BATCH_BYTES = 4 << 20
_SEGMENTS_PER_BATCH = 30_000


@dataclass(frozen=True)
class Winnowing:
    """The minimum duplicate length and anchor length (in words), and the matching steps that depend on them."""

    min_words: int
    anchor_words: int
    crowded: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend beyond its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, words: WordBatch, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash and position, the first window that selected it, and how many windows did."""
        ngram_hashes = hash_ngrams(hashes, self.anchor_words)
        window_starts = words.gram_starts(self.min_words)
        num_windows = max(len(ngram_hashes) - self.reach, 0)
        min_hashes = ngram_hashes[:num_windows].copy()
        shifts = np.zeros(num_windows, np.int16)
        for shift in range(1, self.reach + 1):
            np.maximum(
                shifts,
                (ngram_hashes[shift : shift + num_windows] < min_hashes)
                * np.int16(shift),
                out=shifts,
            )
            np.minimum(
                min_hashes, ngram_hashes[shift : shift + num_windows], out=min_hashes
            )
        selected = window_starts + shifts[window_starts]
        offsets = run_offsets(selected)
        positions = selected[offsets[:-1]]
        return (
            ngram_hashes[positions] & ((1 << _ANCHOR_BITS) - 1),
            positions,
            window_starts[offsets[:-1]],
            np.diff(offsets),
        )

    def seeds(self, batch: pa.RecordBatch) -> dict:
        """Return every anchor occurrence, with ``marked`` set if its segment is sampled for hot key detection."""
        words = WordBatch(batch["text"])
        hashes = words.hashes()
        anchors, positions, first_windows, window_counts = self.anchors(words, hashes)
        prefix_sums = lengths_to_offsets(hashes)
        is_sampled = (
            prefix_sums[first_windows + window_counts - 1 + self.min_words]
            - prefix_sums[first_windows]
        ) % self.crowded == 0
        return {
            "doc_id": batch["doc_id"].take(words.rows[positions]),
            "anchor": anchors,
            "marked": is_sampled,
        }

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the segments around shared anchors. Those resolved map-side are emitted as matches, with null ``words``."""
        for batch in slice_batches(batches, _RESOLVE_BATCH_BYTES):
            words = WordBatch(batch["text"])
            hashes = words.hashes()
            anchors, positions, first_windows, window_counts = self.anchors(
                words, hashes
            )
            cold_anchors, hot_anchors = (
                value_counts(batch[name].flatten().to_numpy())[0]
                for name in ("quiet", "crowded")
            )
            cold = find(anchors, cold_anchors)[0]
            hot = find(anchors, hot_anchors)[0]
            hot_windows = concat_ranges(first_windows[hot], window_counts[hot])
            starts = np.append(first_windows[cold], hot_windows)
            lengths = (
                np.append(window_counts[cold] - 1, np.zeros_like(hot_windows))
                + self.min_words
            )
            anchor_offsets = (
                np.append(
                    positions[cold], np.repeat(positions[hot], window_counts[hot])
                )
                - starts
            )
            keys = np.append(
                anchors[cold], hash_ngrams(hashes, self.min_words)[hot_windows]
            )
            rows = words.rows[starts]
            order = np.lexsort((batch["doc_id"].to_numpy()[rows], keys))
            for chunk_start in range(0, len(order), _SEGMENTS_PER_BATCH):
                indices = order[chunk_start : chunk_start + _SEGMENTS_PER_BATCH]
                columns = {
                    "doc_id": batch["doc_id"].take(rows[indices]),
                    "version": batch["version"].take(rows[indices]),
                    "length": lengths[indices].astype(np.int32),
                    "key": keys[indices],
                    "lead": anchor_offsets[indices].astype(np.int32),
                    "words": words.passages(starts[indices], lengths[indices]),
                }
                yield self._settle(
                    _collapse_duplicate_segments(
                        pa.record_batch(columns),
                        starts[indices] - words.bounds[rows[indices]],
                    )
                )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the matches among segments, which must be sorted by key and ``doc_id``."""
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            resolved = batch.filter(batch["words"].is_null())
            yield _explode_starts(
                resolved, np.zeros(len(resolved)), resolved["length"].to_numpy()
            )
            segments = pa.concat_batches(
                [*carryover, batch.filter(batch["words"].is_valid())]
            )
            if len(segments):
                rows, match_offsets, lengths, reference_rows = self._extend(segments)
                yield _explode_starts(
                    segments.drop_columns("words").take(rows), match_offsets, lengths
                )
                keys = segments["key"].to_numpy()
                carryover = [
                    segments.take(reference_rows[keys[reference_rows] == keys[-1]])
                ]

    def _settle(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(segments.column_names, segments.columns))
        is_resolved = np.zeros(len(segments), bool)
        rows, _, lengths, _ = self._extend(segments)
        is_resolved[rows[lengths == columns["length"].to_numpy()[rows]]] = True
        keys = np.where(
            is_resolved, mix64(columns["doc_id"].to_numpy()), columns["key"]
        )
        segments = pa.record_batch(
            {
                **columns,
                "key": keys,
                "words": pc.if_else(is_resolved, None, columns["words"]),
            }
        )
        return segments.sort_by("doc_id")  # compresses better

    def _extend(self, segments: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Match segments, sorted by key and ``doc_id``, against those of earlier documents.

        Returns each match's row, word offset within its segment and length, followed by the rows used as alignment
        references, which together contain every window of their key.
        """
        doc_ids, keys, anchor_offsets, segment_lengths = (
            segments[name].to_numpy() for name in ("doc_id", "key", "lead", "length")
        )
        # One row of word ids per segment, aligned on the anchor and padded with -1.
        width = self.min_words + self.reach
        left_padding = self.reach - anchor_offsets
        aligned = np.full((len(keys), width), -1, np.int32)
        word_ids = (
            pc.ascii_split_whitespace(segments["words"])
            .flatten()
            .dictionary_encode()
            .indices
        )
        aligned.put(
            concat_ranges(width * np.arange(len(keys)) + left_padding, segment_lengths),
            word_ids.to_numpy(),
        )
        pending, results = np.arange(len(keys)), []
        while len(pending):
            group_offsets = run_offsets(keys[pending])
            reference_rows = pending[group_offsets[:-1]]
            rows = np.delete(pending, group_offsets[:-1])
            row_references = np.repeat(reference_rows, np.diff(group_offsets) - 1)
            is_equal = (aligned[rows] == aligned[row_references]) & (aligned[rows] >= 0)
            left_lengths = np.logical_and.accumulate(
                is_equal[:, : self.reach][:, ::-1], axis=1
            ).sum(axis=1)
            match_lengths = left_lengths + np.logical_and.accumulate(
                is_equal[:, self.reach :], axis=1
            ).sum(axis=1)
            is_match = (match_lengths >= self.min_words) & (
                doc_ids[row_references] < doc_ids[rows]
            )
            results.append(
                (
                    rows[is_match],
                    (anchor_offsets[rows] - left_lengths)[is_match],
                    match_lengths[is_match],
                    reference_rows,
                )
            )
            pending = rows[match_lengths < segment_lengths[rows]]
        return tuple(map(np.concatenate, zip(*results)))


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5, crowded: int = 256
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the original input, not in
    the deduplicated text. Each row has ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``repeats``:
    the maximal removed spans, as ``start`` and ``length`` in words. Whitespace is preserved, except after a removed
    word. Duplicates within one document, or between rows with the same ``doc_id``, are kept.
    """
    return _compute_remainders(
        select_texts(docs), Winnowing(min_words, anchor_words, crowded)
    ).select("doc_id", "remainder.*")


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5, crowded: int = 256
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep the input columns and drop documents that lose all their words.

    ``n_chars``, if present, is updated to match the new text. Documents with nothing removed are returned unchanged.
    """
    other_columns = [quoted_col(name) for name in docs.columns if name != "text"]
    texts = select_texts(
        docs, struct(*other_columns).alias("others"), isnull("text").alias("textless")
    )
    remainders = _compute_remainders(texts, Winnowing(min_words, anchor_words, crowded))
    updated_columns = {
        "text": expr("IF(textless, NULL, remainder.text)"),
        "n_chars": expr(
            "IF(remainder.n_removed > 0, length(remainder.text), others.n_chars)"
        ),
    }
    remainders = remainders.filter(
        "remainder.n_removed < greatest(remainder.n_words, 1)"
    )
    return remainders.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _compute_remainders(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    texts = texts.withColumn("version", F.hash("text"))
    seeds = map_text_slices(
        texts.select("doc_id", "text"),
        winnowing.seeds,
        "doc_id bigint, anchor bigint, marked boolean",
    )
    shared_anchors = (
        seeds.groupBy("anchor")
        .agg(*named_columns(uses="count(*)", busy="bool_or(marked)"))
        .filter("uses > 1")
    )
    anchor_set_aggs = named_columns(
        quiet="collect_set(IF(busy, NULL, anchor))",
        crowded="collect_set(IF(busy, anchor, NULL))",
    )
    doc_anchors = materialize_and_release_shuffles(
        seeds.join(prepare_for_skew_join(shared_anchors), "anchor")
        .groupBy("doc_id")
        .agg(*anchor_set_aggs)
    )
    # Map-side resolution depends on which rows are in a slice, so a retried task must see them in the same order.
    candidates = (
        texts.select("doc_id", "text", "version")
        .join(doc_anchors, "doc_id")
        .sortWithinPartitions("doc_id", "version")
    )
    segments = candidates.mapInArrow(winnowing.stretches, _SEGMENTS_SCHEMA).repartition(
        "key"
    )
    matches = segments.sortWithinPartitions("key", "doc_id").mapInArrow(
        winnowing.matches, _MATCHES_SCHEMA
    )
    spans = matches.groupBy(*named_columns(cut_id="doc_id", cut_version="version")).agg(
        *named_columns(spans="collect_set(shiftleft(BIGINT(start), 32) + length)")
    )
    # Keep the id as the only equi-join key so that Spark reuses the shuffle of the texts from the anchor join.
    texts_with_spans = texts.join(
        spans, expr("doc_id = cut_id AND (version ^ cut_version) = 0"), "left"
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, _REMAINDER_SCHEMA
    ).asNondeterministic()  # stops a later filter from re-evaluating it
    return texts_with_spans.withColumn(
        "remainder", remove_spans_udf("text", expr("coalesce(spans, array())"))
    )


def _collapse_duplicate_segments(
    segments: pa.RecordBatch, starts: np.ndarray
) -> pa.RecordBatch:
    """Collapse consecutive identical segments into one row, collecting their ``starts``."""
    is_boundary = np.any(
        [pc.not_equal(column[1:], column[:-1]) for column in segments.columns], axis=0
    )
    offsets = run_offsets(lengths_to_offsets(is_boundary)).astype(np.int32)
    return segments.take(offsets[:-1]).append_column(
        "starts", pa.ListArray.from_arrays(offsets, np.int32(starts))
    )


def _explode_starts(
    segments: pa.RecordBatch, match_offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    rows = pc.list_parent_indices(segments["starts"]).to_numpy()
    starts = np.int32(segments["starts"].flatten().to_numpy() + match_offsets[rows])
    matches = segments.select(["doc_id", "version"]).take(rows)
    return matches.append_column("start", starts).append_column(
        "length", np.int32(lengths[rows])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    packed_spans = spans.flatten().to_numpy()
    span_starts = words.bounds[
        offsets_to_parent_indices(lengths_to_offsets(spans.value_lengths().to_numpy()))
    ] + (packed_spans >> 32)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(span_starts, packed_spans & 0xFFFFFFFF)] = True
    offsets = run_offsets(2 * words.rows + is_removed)
    run_starts = offsets[:-1][is_removed[offsets[:-1]]]
    run_ends = offsets[1:][is_removed[offsets[:-1]]]
    rows = words.rows[run_starts]
    line_breaks = words.text_bounds[1:] - 1
    removed_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[run_ends], line_breaks[rows]
        )
        - words.starts[run_starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[run_starts], removed_bytes)] = keep_mask[
        line_breaks
    ] = False
    remaining_bytes = (
        np.diff(words.text_bounds)
        - 1
        - np.bincount(rows, removed_bytes, len(texts)).astype(np.int64)
    )
    remainder = {
        "text": from_byte_buffer(
            words.data[keep_mask], lengths_to_offsets(remaining_bytes)
        ).view(pa.string()),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(rows, run_ends - run_starts, len(texts)).astype(
            np.int64
        ),
        "repeats": build_struct_lists(
            rows,
            len(texts),
            start=np.int32(run_starts - words.bounds[rows]),
            length=np.int32(run_ends - run_starts),
        ),
    }
    return pa.record_batch(remainder).to_struct_array()


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, with a SHA-256 digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    remainders = remove_duplicate_spans(read_corpus(spark, data_dir))
    return remainders.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
