"""Group identical passages of a corpus into the same task, regardless of which documents contain them.

A window is a passage of the minimum length that counts as a repeat. Winnowing (Schleimer, Wilkerson and Aiken, 2003)
assigns it a seed: the minimum hash of its n-grams. Identical windows have the same seed, so the corpus can be
partitioned by seed for comparison. Adjacent windows usually share a seed, and a run of such windows forms one segment.

Three steps bound the input size of a task. Segments with a unique seed are filtered out before any text is shuffled.
Identical segments, identified by 128 bits of hashes, are deduplicated into one variant with a copy count. If a seed is
still skewed, its variants are resegmented so that each window is seeded by its own hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, struct

from brewatlas.functions.evaluation import let
from brewatlas.llm.arrays import Texts, mix64, run_start_mask, concat_ranges, slices
from brewatlas.llm.documents import DOC_KEY, total_text_bytes
from brewatlas.llm.recurring import find_duplicate_rows
from brewatlas.workspace import save

PERIODIC_WINDOWS = 32
CROWDED_BYTES = 4 * 2**20
BLOCK_BYTES = 2**20

_BYTES_PER_SEGMENT = 32
_SITE_SCHEMA = (
    "seed bigint, variant bigint, doc_id bigint, text_tag int, start int, length int"
)
_PLACE = [*DOC_KEY, "start"]


class SegmentBatch(NamedTuple):
    """Segments of a batch of texts: text index, byte offset in the text buffer, byte length, seed and variant hashes."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    seed: np.ndarray
    variant: np.ndarray


# Splits texts into segments, given the n-gram length.
Segmenter = Callable[[Texts, int], SegmentBatch]


@dataclass(frozen=True)
class SharedSegments:
    """Candidate segments that may contain a repeat.

    `variants` holds each distinct segment at its first position (doc_id, text_tag, start), with its seed, variant,
    length, copies and content. `later` holds the position and length of all other copies. `sites` holds every
    occurrence, keyed by seed and variant.
    """

    variants: DataFrame
    later: DataFrame
    sites: DataFrame
    size: int

    def compare(
        self, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Partition the variants into blocks by seed and apply `work` to each block, sorted by seed and position."""

        def compare_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = pa.concat_batches(list(batches))
            yield from work(
                block.sort_by([(name, "ascending") for name in ("seed", *_PLACE)])
            )

        block_id = pmod("seed", lit(max(1, ceil(self.size / BLOCK_BYTES))))
        return (
            self.variants.withColumn("block", block_id)
            .groupBy("block")
            .applyInArrow(compare_block, schema)
        )


def find_shared_segments(
    docs: DataFrame, cut: Segmenter, gram: int, window: int
) -> SharedSegments:
    """Segment keyed documents using n-grams of length `gram`, and keep the segments whose seed is not unique."""
    estimated_segments = total_text_bytes(docs) // _BYTES_PER_SEGMENT
    occurrences = save(
        find_duplicate_rows(
            docs,
            partial(_extract_occurrences, cut=cut, gram=gram),
            _SITE_SCHEMA,
            estimated_segments,
        )
    ).frame
    variants = save(
        _with_content(
            _deduplicate_segments(occurrences.withColumn("copies", lit(1))), docs
        )
    )
    later_occurrences = _get_later_occurrences(occurrences, variants.frame)
    seed_sizes = variants.frame.groupBy("seed").agg(expr("sum(length) AS size"))
    skewed_seeds = save(seed_sizes.filter(f"size > {CROWDED_BYTES}").select("seed"))
    if not skewed_seeds.rows:
        return SharedSegments(
            variants.frame, later_occurrences, occurrences.drop("length"), variants.size
        )

    windows = save(
        variants.frame.join(skewed_seeds.for_join(), "seed", "left_semi").mapInArrow(
            partial(_resegment_variants, cut=cut, window=window),
            f"{_SITE_SCHEMA}, copies bigint, whole_seed bigint, whole_variant bigint, offset int",
        )
    ).frame
    distinct_windows = save(_deduplicate_segments(windows)).frame
    is_repeated = expr("sum(copies) OVER (PARTITION BY seed) > 1")
    repeated_windows = save(
        _with_content(
            distinct_windows.withColumn("recurs", is_repeated).filter("recurs"), docs
        )
    )
    window_occurrences = (
        occurrences.selectExpr(
            "seed AS whole_seed", "variant AS whole_variant", *_PLACE
        )
        .join(windows.drop(*_PLACE), ["whole_seed", "whole_variant"])
        .selectExpr("seed", "variant", *DOC_KEY, "start + offset AS start")
    )
    return SharedSegments(
        variants.frame.join(skewed_seeds.for_join(), "seed", "left_anti").unionByName(
            repeated_windows.frame
        ),
        later_occurrences.unionByName(
            _get_later_occurrences(windows, distinct_windows)
        ),
        occurrences.drop("length")
        .join(skewed_seeds.for_join(), "seed", "left_anti")
        .unionByName(window_occurrences),
        variants.size + repeated_windows.size,
    )


def winnow(
    ngram_hashes: np.ndarray,
    bounds: np.ndarray,
    gram: int,
    window: int,
    periodic_windows: int = PERIODIC_WINDOWS,
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, first token, token count and seed, given the n-gram hash at each token.

    With `periodic_windows` set to 1, a string contained in one segment is contained in a segment wherever it occurs.
    """
    min_hashes, width = ngram_hashes, gram
    while width < window:
        step = min(width - gram + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_run_start = run_start_mask(min_hashes)
    is_run_start[bounds[bounds < len(is_run_start)]] = True
    # The seed never changes in periodic text, so split after each occurrence of it to get identical segments, and batch
    # short periods together. The first period is not batched, so the seed of a repeat within the run still recurs.
    follows_seed = np.append(False, ngram_hashes[: len(min_hashes)] == min_hashes)[:-1]
    starts = np.flatnonzero(is_run_start | follows_seed)
    index_in_run = concat_ranges(
        0, np.diff(np.flatnonzero(is_run_start[starts]), append=len(starts))
    )
    periods_per_segment = 2 ** np.log2(
        periodic_windows / np.diff(starts, append=len(min_hashes))
    ).clip(min=0).astype(np.int64)
    starts = starts[(index_in_run - 1).clip(min=0) % periods_per_segment == 0]

    text_idx = np.searchsorted(bounds, starts, "right") - 1
    lengths = np.minimum(
        np.diff(starts, append=len(min_hashes)) + window - 1,
        bounds[text_idx + 1] - starts,
    )
    has_full_window = lengths >= window
    return (
        text_idx[has_full_window],
        starts[has_full_window],
        lengths[has_full_window],
        mix64(min_hashes[starts[has_full_window]]),
    )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*_PLACE, "length")).alias("first")
    deduplicated = occurrences.groupBy("seed", "variant").agg(
        first_occurrence, expr("sum(copies) AS copies")
    )
    return deduplicated.select("seed", "variant", "first.*", "copies")


def _get_later_occurrences(occurrences: DataFrame, variants: DataFrame) -> DataFrame:
    return occurrences.select(*_PLACE, "length").join(
        variants.select(*_PLACE), _PLACE, "left_anti"
    )


def _with_content(variants: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each variant's bytes. Variants are grouped by document before the join to avoid copying the text for each."""
    variants_by_doc = variants.groupBy(*DOC_KEY).agg(
        expr("collect_list(struct(seed, variant, start, length, copies)) AS wanted")
    )
    content_expr = let(
        """transform(wanted, it -> struct(it.seed, it.variant, it.start, it.length, it.copies,
                                          substring(bytes, it.start + 1, it.length) AS content))""",
        bytes="binary(text)",
    )
    return (
        docs.dropDuplicates(DOC_KEY)
        .join(variants_by_doc, DOC_KEY)
        .selectExpr(*DOC_KEY, f"inline({content_expr})")
    )


def _segment_column(column: pa.Array, cut: Segmenter, gram: int) -> SegmentBatch:
    """Segment a text column, locating each segment by row index and byte offset within that row's text."""
    parts = []
    for row_slice, texts in slices(column):
        segments = cut(texts, gram)
        parts.append(
            segments._replace(
                text=segments.text + row_slice.start,
                start=segments.start - texts.bounds[segments.text],
            )
        )
    return SegmentBatch(*map(np.concatenate, zip(*parts)))


def _occurrence_columns(
    batch: pa.RecordBatch, segments: SegmentBatch
) -> dict[str, np.ndarray | pa.Array]:
    return {
        "seed": segments.seed.view(np.int64),
        "variant": segments.variant.view(np.int64),
        **{name: batch[name].take(segments.text) for name in DOC_KEY},
        "start": segments.start.astype(np.int32),
        "length": segments.length.astype(np.int32),
    }


def _extract_occurrences(
    batch: pa.RecordBatch, cut: Segmenter, gram: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    segments = _segment_column(batch["text"], cut, gram)
    return segments.seed, pa.record_batch(_occurrence_columns(batch, segments))


def _resegment_variants(
    batches: Iterator[pa.RecordBatch], cut: Segmenter, window: int
) -> Iterator[pa.RecordBatch]:
    """Resegment variants with the n-gram length set to the window length."""
    for batch in batches:
        segments = _segment_column(batch["content"], cut, window)
        parents = batch.drop_columns("content").take(segments.text)
        columns = _occurrence_columns(
            batch, segments._replace(start=segments.start + parents["start"].to_numpy())
        )
        parent_columns = {
            "copies": parents["copies"],
            "whole_seed": parents["seed"],
            "whole_variant": parents["variant"],
        }
        yield pa.record_batch(
            {**columns, **parent_columns, "offset": segments.start.astype(np.int32)}
        )
