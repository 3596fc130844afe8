"""Near-duplicate detection using b-bit MinHash (Li and König, 2010) and a multi-index Hamming join.

Documents with identical word sequences are collapsed to one representative. The Hamming join connects every pair of
representatives whose signatures are within its distance threshold. Within the resulting candidate clusters, matches
are verified on the full shingle sets, using the actual words rather than their hashes. Text is shuffled only for
documents in a candidate cluster; the others shuffle just their signature.

There are no false positives. A false negative occurs only if two signatures are too far apart by chance: with the
default index, 2 in 10,000 pairs at a similarity of exactly 0.75, and under 1 in a million at 0.8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from paystrata.functions.sql import aliased_exprs
from paystrata.llm.arrays import (
    iter_chunks,
    factorize,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    splitmix64,
    segment_sums,
)
from paystrata.llm.components import connected_components
from paystrata.llm.frames import HAS_WORD, select_id_and_text, collapse_duplicates
from paystrata.llm.hamming import SYMBOL_DTYPE, MultiIndex, hamming_components
from paystrata.llm.linking import ROWS_PER_SPLIT, link_within_groups
from paystrata.llm.words import Words, lower_ascii, window_hashes
from paystrata.operators.skew import lookup_join, semi_join, anti_join
from paystrata.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: documents match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with A to Z lowercased. A shorter text forms a single
    shingle. ``index`` must tolerate a fraction of differing symbols well above ``1 - threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    index: MultiIndex = MultiIndex()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        expected_distance = self.index.n_symbols * (1 - self.threshold)
        if (
            self.index.max_distance
            < expected_distance + 3 * (expected_distance * self.threshold) ** 0.5
        ):
            raise ValueError(
                "This index would miss pairs at the threshold; use shorter chunks or allow more errors"
            )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    piece_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Other columns are ignored.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and that document is ``kept``. Null
    or wordless texts match nothing. Rows with a null id have no component and are kept. Rows that share an id are
    treated as one document, which can match on any of its texts. Texts are compared in full, regardless of length.
    """
    sketches, components = _sketch_and_cluster(
        select_id_and_text(docs), similarity, piece_rows
    )
    return sketches.join(components, col("doc_id") == col("node"), "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    other_texts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns. Most rows are not shuffled.

    ``other_texts`` holds additional versions of some of these documents, which are also used for matching.
    """
    texts = (
        select_id_and_text(docs)
        if other_texts is None
        else select_id_and_text(docs).union(select_id_and_text(other_texts))
    )
    _, components = _sketch_and_cluster(texts, similarity, ROWS_PER_SPLIT)
    rows = docs.select(
        col("doc_id").cast("bigint").alias("node"), struct("*").alias("row")
    )
    return anti_join(rows, components, "node").select("row.*")


def _sketch_and_cluster(
    docs: DataFrame, similarity: SimilarityConfig, piece_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized sketch of every row and the component of every non-root document."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    sketches = materialize(
        docs.mapInArrow(lambda batches: _sketch(batches, similarity), schema),
        "sketches",
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct = valid_sketches.groupBy("digest").agg(
        *aliased_exprs(
            node="min(doc_id)", signature="first(signature)", n_copies="count(*)"
        )
    )
    with materialized(distinct, "signatures") as signatures:
        candidates = hamming_components(signatures, similarity.index, piece_rows)
        verified = _verify_candidates(docs, candidates, similarity, piece_rows)
        representatives = signatures.filter("n_copies > 1").select("digest", "node")
        exact_duplicates = lookup_join(
            valid_sketches.select("doc_id", "digest"), representatives, "digest"
        )
        return sketches, connected_components(
            exact_duplicates.select("doc_id", "node").union(verified)
        )


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    piece_rows: int,
) -> DataFrame:
    roots = candidates.selectExpr("component AS node", "component").distinct()
    clusters = materialize(
        candidates.union(roots).toDF("doc_id", "group"), "neighbours"
    )
    distinct = collapse_duplicates(semi_join(docs, clusters, "doc_id")).filter(
        "first_copy = 0"
    )
    texts = distinct.filter(HAS_WORD).join(clusters, "doc_id")
    members = texts.select(
        "group", *aliased_exprs(node="doc_id", payload="binary(text)")
    )
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    comparer = partial(
        _make_jaccard_comparer, width=similarity.shingle_words, threshold=threshold
    )
    return link_within_groups(members, comparer, piece_rows)


def _hashed_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of each text's sorted, distinct shingle hashes."""
    hashes = words.hashes()
    counts = _count_shingles(words, width)
    by_first_word = np.zeros(len(words), np.uint64)
    full_width_hashes = window_hashes(hashes, width)
    by_first_word[: len(full_width_hashes)] = full_width_hashes
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < width)]
    ).tolist():
        starts = words.first[:-1][words.counts == length]
        by_first_word[starts] = window_hashes(
            hashes[(starts[:, None] + np.arange(length)).ravel()], length
        )[::length]

    shingles = by_first_word[concat_ranges(words.first[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_starts = find_run_starts(shingles, np.repeat(np.arange(len(counts)), counts))
    return np.searchsorted(run_starts, offsets), shingles[run_starts]


def _exact_shingle_sets(
    texts: pa.LargeBinaryArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_hashed_shingle_sets``, but with collision-free shingle ids that are valid only within ``texts``."""
    words = Words(lower_ascii(texts))
    counts = _count_shingles(words, width)
    text_indices = np.arange(len(texts))
    padded = np.insert(words.codes() + 1, np.repeat(words.first[1:], width - 1), 0)
    starts = concat_ranges(words.first[:-1] + (width - 1) * text_indices, counts)
    shingles = padded[starts]
    for step in range(1, width):
        shingles = factorize(pa.array(shingles << 32 | padded[starts + step]))
    text_shingle_keys = np.sort(np.repeat(text_indices, counts) << 32 | shingles)
    run_starts = find_run_starts(text_shingle_keys)
    return (
        np.searchsorted(run_starts, lengths_to_offsets(counts)),
        text_shingle_keys[run_starts] & 0xFFFFFFFF,
    )


def _count_shingles(words: Words, width: int) -> np.ndarray:
    return np.maximum(words.counts - width + 1, words.counts > 0)


def _compute_signatures(
    offsets: np.ndarray, shingles: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return one signature per set: the low bits of its minimum hash under each of ``n_symbols`` odd multipliers."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    hashes = shingles.astype(np.uint32)
    permuted = np.empty_like(hashes)
    signatures = np.zeros((len(offsets) - 1, n_symbols), SYMBOL_DTYPE)
    for symbol, multiplier in enumerate(
        splitmix64(np.arange(1, n_symbols + 1)).astype(np.uint32) | 1
    ):
        signatures[non_empty, symbol] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return signatures


def _sketch(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for chunk in iter_chunks(batch["text"]):
            words = Words(lower_ascii(chunk))
            width = similarity.shingle_words
            offsets, shingles = _hashed_shingle_sets(words, width)
            sizes.append(np.diff(offsets))
            # Only texts with a repeated hash can contain a collision, so only those need an exact recount.
            has_repeated_hash = sizes[-1] < _count_shingles(words, width)
            sizes[-1][has_repeated_hash] = np.diff(
                _exact_shingle_sets(chunk.filter(has_repeated_hash), width)[0]
            )
            normalized_texts = words.phrases(words.first[:-1], words.counts).to_pylist()
            digests += [
                blake2b(text, digest_size=16).digest() for text in normalized_texts
            ]
            signatures.append(
                _compute_signatures(offsets, shingles, similarity.index.n_symbols)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.concatenate(sizes),
                "digest": pa.array(digests, pa.binary()),
                "signature": pack_binary(
                    np.arange(batch.num_rows + 1), np.concatenate(signatures)
                ).cast(pa.binary()),
            }
        )


def _make_jaccard_comparer(
    texts: pa.LargeBinaryArray, width: int, threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard predicate for a tile. Shingles unique to one text count only towards its set size."""
    offsets, codes = _exact_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    doc_freqs = np.bincount(codes)
    is_shared = doc_freqs[codes] > 1
    codes, n_shared = codes[is_shared], segment_sums(is_shared, offsets)
    shared_offsets = lengths_to_offsets(n_shared)

    def meets_threshold(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (sizes[query] + sizes[candidates] - overlap) * threshold.numerator
        )

    def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
        matches = meets_threshold(
            np.minimum(n_shared[query], n_shared[candidates]), query, candidates
        )
        to_verify = candidates[matches]
        in_query = np.zeros(len(doc_freqs), bool)
        in_query[codes[shared_offsets[query] : shared_offsets[query + 1]]] = True
        overlap = segment_sums(
            in_query[
                codes[concat_ranges(shared_offsets[to_verify], n_shared[to_verify])]
            ],
            lengths_to_offsets(n_shared[to_verify]),
        )
        matches[matches.copy()] = meets_threshold(overlap, query, to_verify)
        return matches

    return is_match
