"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A corpus does not fit in a single tree, so the join first groups candidate sets into blocks:

1. Prefilter: a set with more unshared shingles than the threshold allows cannot match any other.
   Counting them in a fixed fraction of the hash range is enough to prune most documents.
2. Deduplication: identical sets are replaced by one representative.
3. Prefix filtering: with shingles ordered from rare to frequent, two similar sets must share a
   shingle in their prefixes. Each prefix shingle assigns its set to the block of the lowest id
   containing that shingle, so similar sets share a block. Boilerplate sorts last and forms none.
4. Tiling: a large block is split into parts, and each pair of parts is a tile of bounded size. In
   each tile an R-tree bounds the overlaps, and candidate pairs are verified on their shingles.

A tile emits one row per linked set rather than per pair, and connected components merge the groups
across tiles. Exact link counting takes time proportional to the number of links, distributed over
the tiles. ``find_near_duplicates`` finds the same components without counting links. Shingles are
compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from ringrank.functions.columns import named
from ringrank.llm.arrays import lengths_to_offsets
from ringrank.llm.corpus import with_shuffle_hash_hint, deduplicate_by_doc_id
from ringrank.llm.rtree import RTree, count_vectors, is_similar
from ringrank.llm.runtime import Workspace, map_slices
from ringrank.llm.words import hash_ngrams, hash_words
from ringrank.operators.components import connected_components
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import materialize

# Fraction of the hash range to sample, as a multiple of the allowed fraction of unshared shingles.
_PREFILTER_MARGIN = 1.5
# Fixed cost per set, on top of its shingle count. Limits the number of tiny sets in a tile.
_SET_OVERHEAD = 1_000
# With at least this many parts, comparing a block to one part first saves more tiles than it adds.
_LARGE_BLOCK_PARTS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are linked as near-duplicates.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, and A-Z is lowercased.
        percent: Minimum Jaccard similarity of two linked sets, as a percentage.
        part_shingles: Approximate number of shingles indexed per task. Does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    part_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents whose sets of distinct shingles meet the Jaccard similarity threshold.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``n_links`` (the number of directly linked documents).

    A text shorter than the shingle size becomes a single shingle. A null or blank text has no
    shingles and no links. Rows are deduplicated by id, keeping the text that sorts last. A row with
    a null id has no links and a null component.
    """
    return _similarity_join(docs, similarity, every_link=True)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute ``jaccard_join`` without ``n_links``, at linear cost even for huge dense clusters."""
    return _similarity_join(docs, similarity, every_link=False).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each ``find_near_duplicates`` component."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = find_near_duplicates(docs, similarity).filter("doc_id != component_id")
    return docs.join(
        with_shuffle_hash_hint(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)


def _similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    texts = deduplicate_by_doc_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    with Workspace(docs.sparkSession) as workspace:
        unshared_counts = workspace.keep(_count_unshared_shingles(texts, similarity))
        sets = workspace.keep(
            map_slices(
                texts.join(with_shuffle_hash_hint(unshared_counts), "doc_id", "left"),
                partial(_summarize_shingle_sets, similarity=similarity),
                "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>",
            )
        )
        candidates = sets.filter("digest IS NOT NULL")
        distinct_sets = candidates.groupBy("digest").agg(
            *named(set_id="min(doc_id)", copies="count(*)")
        )
        distinct_sets = workspace.keep(distinct_sets)
        points = candidates.selectExpr("doc_id AS set_id", "n_shingles", "shingles")
        points = workspace.keep(
            points.join(with_shuffle_hash_hint(distinct_sets.drop("digest")), "set_id")
        )
        members = workspace.keep(_assign_blocks(points, similarity))
        if every_link:
            linked = workspace.keep(_search_blocks(points, members, similarity))
        else:
            linked = _connect_blocks(points, members, similarity, workspace)

        roots = connected_components(linked.select("set_id", "lowest_id")).toDF(
            "set_id", "root"
        )
        link_counts = linked.groupBy("set_id").agg(*named(partners="sum(partners)"))
        results = distinct_sets.join(roots, "set_id", "left").join(
            link_counts, "set_id", "left"
        )
        results = skew_join(candidates.select("doc_id", "digest"), results, "digest")
        return materialize(
            sets.select("doc_id", "n_shingles")
            .join(results, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(root, set_id, doc_id) AS component_id",
                "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
            )
        )


def _count_unshared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of shingles unique to each document."""
    sample_fraction = min(
        1.0, _PREFILTER_MARGIN * (100 - similarity.percent) / 100 + 0.01
    )
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def sample_shingles(batch: pa.RecordBatch) -> Sequence:
        sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        return batch["doc_id"], _to_list_array(
            [hashes[hashes <= max_hash] for hashes in sets]
        )

    return (
        map_slices(texts, sample_shingles, "doc_id bigint, shingles array<bigint>")
        .selectExpr("doc_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*named(doc_id="min(doc_id)", holders="count(*)"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(*named(n_private="count(*)"))
    )


def _summarize_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Sequence:
    """Return each set's size, plus its digest and shingles if it passes the prefilter."""
    sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    max_overlaps = sizes - batch["n_private"].fill_null(0).to_numpy()
    has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    is_candidate = (
        has_id & (sizes > 0) & (100 * max_overlaps >= similarity.percent * sizes)
    )
    sets = [
        hashes if keep else hashes[:0]
        for hashes, keep in zip(sets, is_candidate, strict=True)
    ]
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
    ]
    return batch["doc_id"], sizes, digests, _to_list_array(sets)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = hash_words(texts)
    ngrams = hash_ngrams(words, shingle_words)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            sets.append(hash_ngrams(words[start:end], max(end - start, 1)))
        else:
            hashes = np.sort(ngrams[start : end - shingle_words + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
    return sets


def _to_list_array(sets: Sequence[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(hashes) for hashes in sets]))
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _assign_blocks(points: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to blocks, returning rows of ``set_id``, ``n_shingles`` and ``block``.

    Uses prefix filtering, with shingles ordered by frequency and then by the lowest set id that
    contains them. For two sets to be similar, the suffix of each that starts at their first shared
    shingle must be long enough to hold the required overlap.
    """
    postings = points.selectExpr("set_id", "n_shingles", "explode(shingles) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*named(holders="count(*)", block="min(set_id)"))
        .filter("holders > 1")
    )
    suffix_size_sql = (
        "sum(count) OVER (PARTITION BY set_id ORDER BY holders DESC, block DESC)"
    )
    return (
        skew_join(postings, shared_shingles, "shingle")
        .groupBy("set_id", "n_shingles", "holders", "block")
        .count()
        .selectExpr("set_id", "n_shingles", "block", f"{suffix_size_sql} AS left_over")
        .filter(f"100 * left_over >= {similarity.percent} * n_shingles")
        .drop("left_over")
        .distinct()
    )


def _connect_blocks(
    points: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find enough links to produce the same components as a full ``_search_blocks``.

    A large block is first compared with just one of its parts. Sets in the resulting largest
    component need not be compared with each other, so only the remaining sets are compared with
    the whole block.
    """
    block_sizes = members.groupBy("block").agg(*named(crowd=_parts("true", similarity)))
    block_sizes = workspace.keep(block_sizes.filter(f"crowd >= {_LARGE_BLOCK_PARTS}"))
    if block_sizes.isEmpty():
        return workspace.keep(_search_blocks(points, members, similarity))
    large_block_members = skew_join(members, block_sizes, "block")
    first_pass = workspace.keep(
        _search_blocks(
            points, large_block_members, similarity, "pmod(hash(set_id), crowd) = 0"
        )
    )

    roots = connected_components(first_pass.select("set_id", "lowest_id")).toDF(
        "set_id", "root"
    )
    member_roots = members.join(roots, "set_id", "left")
    component_sizes = (
        large_block_members.join(roots, "set_id").groupBy("block", "root").count()
    )
    largest_components = component_sizes.groupBy("block").agg(
        *named(largest="max_by(root, struct(count, root))")
    )
    member_roots = workspace.keep(
        skew_join(member_roots, largest_components, "block", "left")
    )
    second_pass = _search_blocks(
        points, member_roots, similarity, "(root = largest) IS NOT TRUE"
    )
    return first_pass.union(workspace.keep(second_pass))


def _parts(condition: str, similarity: SimilarityConfig) -> str:
    """Build SQL for the number of parts needed for the block members matching ``condition``."""
    total_cost_sql = f"sum(if({condition}, n_shingles + {_SET_OVERHEAD}, 0))"
    return f"least(ceil({total_cost_sql} / {similarity.part_shingles}), count_if({condition}))"


def _search_blocks(
    points: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    is_open: str = "true",
) -> DataFrame:
    """Search each block for similar sets, returning one row per tile and linked set.

    Within a tile, ``lowest_id`` is the smallest reachable id and ``partners`` is the link count.

    Args:
        is_open: SQL predicate on ``members``. A pair is compared only if either set satisfies it.
    """
    members = members.selectExpr("set_id", "n_shingles", "block", f"{is_open} AS open")
    open_parts = _parts("open", similarity)
    other_parts = _parts("NOT open", similarity)
    blocks = members.groupBy("block").agg(
        *named(
            n="count(*)", open_parts=open_parts, parts=f"{open_parts} + {other_parts}"
        )
    )
    blocks_by_set = (
        skew_join(members, blocks.filter("n > 1 AND open_parts > 0"), "block")
        .groupBy("set_id")
        .agg(*named(homes="collect_list(struct(block, open, open_parts, parts))"))
    )
    part_sql = """if(open,
        pmod(xxhash64(set_id), open_parts),
        open_parts + pmod(xxhash64(set_id), parts - open_parts))"""
    tiles = (
        points.join(with_shuffle_hash_hint(blocks_by_set), "set_id")
        .select("*", inline("homes"))
        .selectExpr(
            "*",
            f"{part_sql} AS part",
            "explode(sequence(0, if(open, parts, open_parts) - 1)) AS other_part",
        )
        .select(
            "block",
            "set_id",
            "copies",
            "shingles",
            *named(
                tile="least(part, other_part) * parts + greatest(part, other_part)",
                indexed="part <= other_part",
                asking="part >= other_part",
                lower_blocks="filter(homes.block, home -> home < block)",
            ),
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, similarity.percent)

    return tiles.groupBy("block", "tile").applyInArrow(
        search, "set_id bigint, lowest_id bigint, partners bigint"
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    ids, doc_counts, is_indexed, is_query = (
        tile[name].to_numpy() for name in ("set_id", "copies", "indexed", "asking")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    if is_indexed.any() and is_query.any():
        points = count_vectors(tile["shingles"].to_numpy())
        shingles = _SetIndex(tile["shingles"])
        lower_blocks = _SetIndex(tile["lower_blocks"])
        tree = RTree(points, np.flatnonzero(is_indexed))
        for row, candidates in tree.search(points, np.flatnonzero(is_query), percent):
            if is_query[row]:
                candidates = candidates[candidates > row]
            # Count a pair that shares several blocks only in the lowest one.
            candidates = candidates[lower_blocks.overlaps(row, candidates) == 0]
            overlaps = shingles.overlaps(row, candidates)
            sizes = shingles.sizes
            candidates = candidates[
                is_similar(overlaps, sizes[candidates], sizes[row], percent)
            ]
            link_counts[candidates] += doc_counts[row]
            link_counts[row] += doc_counts[candidates].sum()
            if (roots[candidates] != roots[row]).any():
                roots_to_merge = roots[np.append(candidates, row)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = link_counts > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "lowest_id": roots[has_links],
            "partners": link_counts[has_links],
        }
    )


class _SetIndex:
    """A column of sets, dictionary-encoded so that a membership test is a single lookup."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self._sets = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(self.sizes)[1:-1]
        )
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the set at ``row`` with each candidate set."""
        counts = np.zeros(len(candidates), np.int64)
        non_empty = self.sizes[candidates] > 0
        if self.sizes[row] and non_empty.any():
            self._marked[self._sets[row]] = True
            elements = np.concatenate(
                [self._sets[i] for i in candidates[non_empty].tolist()]
            )
            starts = lengths_to_offsets(self.sizes[candidates[non_empty]])[:-1]
            counts[non_empty] = np.add.reduceat(
                self._marked.take(elements), starts, dtype=np.int32
            )
            self._marked[self._sets[row]] = False
        return counts
