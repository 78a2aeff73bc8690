"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Select each document's seeds: the word k-mers with the minimum hash in some window (minimizers).
   Any two documents that share ``seed_words + window - 1`` consecutive words share a seed.
2. Join each seed to its first occurrence only, in the document with the smallest id. The number of
   matches is then linear, not quadratic, in the number of documents containing a passage.
3. Chain the seeds of each document pair and discard chains that are too short.
4. Fetch the pages of words that each chain overlaps from both documents and align them.
5. A seed may first occur in a document that contains too little of the passage. So, in regions
   dense with shared seeds, hash every run of ``min_words`` words and join the runs that are not
   yet fully covered to their own first occurrence.

The first occurrence of a passage is always retained. Every run of ``min_words`` words that appears
verbatim in an earlier document is found. Near duplicates are found only through seed chains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct

from ringrank.functions.columns import named
from ringrank.llm.arrays import to_binary_array, lengths_to_indices, lengths_to_offsets
from ringrank.llm.chaining import (
    Match,
    align,
    find_chains,
    merge_seeds,
    find_similar_segments,
)
from ringrank.llm.corpus import with_shuffle_hash_hint, deduplicate_by_doc_id
from ringrank.llm.runtime import Workspace, map_slices
from ringrank.llm.words import combine, hash_ngrams, hash_words, word_spans
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import materialize

_PAGE_WORDS = 128
_PASSAGE_SCHEMA = (
    "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int, "
    "identity double"
)


@dataclass(frozen=True)
class PassageRules:
    """Duplicate passage criteria. Words are split on ASCII whitespace; A-Z is lowercased.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum fraction of words that match the source. A near duplicate must also
            share seeds with it: with the default seeds, recall drops for short passages below
            about 0.95, and any passage without ``seed_words`` consecutive matches is missed.
        max_edit: Maximum number of consecutive differing words. Longer insertions are treated as
            new text and retained.
        seed_words: Words per seed.
        window: Minimizer window size. At least one of this many consecutive k-mers is a seed.
        gap_cost: Chain score penalty per word between seeds. Each word within a seed scores 1.
        passes: Number of passes the seed join is split into. Executor disks hold the shuffle data
            of only one pass at a time. Does not affect the result.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit: int = 10
    seed_words: int = 8
    window: int = 8
    gap_cost: float = 0.1
    passes: int = 2

    def __post_init__(self) -> None:
        if (
            self.seed_words + self.window - 1 > self.min_words
            or not 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "a passage must hold a window of seeds, and identity must be a share"
            )
        if self.passes < 1:
            raise ValueError("the seeds need at least one pass")

    @property
    def min_chain(self) -> int:
        """Minimum word span for a chain to be aligned. Every exact duplicate's seeds reach it."""
        return min(self.min_words // 2, self.min_words - 2 * (self.window - 1))


def find_duplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that duplicates part of a document with a smaller id.

    ``start`` and ``end`` are zero-based, end-exclusive word offsets in ``doc_id``; ``source_start``
    and ``source_end`` are the offsets in ``source_id``. ``identity`` is the fraction of matching
    words. Passages from different sources may overlap. Duplicates within a document are ignored.

    Null and short texts yield no passages. Rows are deduplicated by id, keeping the greatest text.
    Rows with a null id are ignored, both as duplicates and as sources.
    """
    with Workspace(docs.sparkSession) as workspace:
        passages, _ = _search_passages(
            deduplicate_by_doc_id(docs.select("doc_id", "text")), rules, workspace
        )
        return materialize(passages)


def report_duplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``removed_words``, ``passages`` and remaining ``text``."""
    return _with_cuts(docs.select("doc_id", "text"), rules).selectExpr(
        "doc_id",
        "coalesce(removed_words, 0) AS removed_words",
        "coalesce(passages, array()) AS passages",
        "coalesce(remainder, row.text) AS text",
    )


def drop_duplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages`` from each document.

    Documents that lose every word are dropped. Each passage is removed with its trailing
    whitespace. All other text is preserved byte for byte.
    """
    updated_row = col("row").withField("text", expr("coalesce(remainder, row.text)"))
    retained_docs = _with_cuts(docs, rules).filter(
        "remainder IS NULL OR remainder != ''"
    )
    return retained_docs.select(updated_row.alias("row")).select("row.*")


def _with_cuts(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each document as ``row``, with its duplicate passages and ``remainder``, if any."""
    docs = deduplicate_by_doc_id(docs)
    rows = docs.select("doc_id", struct("*").alias("row"))
    with Workspace(docs.sparkSession) as workspace:
        passages, candidate_texts = _search_passages(docs, rules, workspace)
        passage_struct = f"struct({', '.join(passages.columns[1:])})"
        passages_by_doc = passages.groupBy("doc_id").agg(
            *named(passages=f"sort_array(collect_list({passage_struct}))")
        )
        passages_by_doc = workspace.keep(passages_by_doc)
        spans = passages_by_doc.selectExpr(
            "doc_id", "passages.start AS starts", "passages.end AS ends"
        )
        schema = "doc_id bigint, removed_words bigint, remainder binary"
        remainders = map_slices(
            candidate_texts.join(spans, "doc_id"), _remove_passages, schema
        )
        remainders = remainders.withColumn("remainder", col("remainder").cast("string"))
        return rows.join(
            materialize(remainders.join(passages_by_doc, "doc_id")), "doc_id", "left"
        )


def _search_passages(
    docs: DataFrame, rules: PassageRules, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate passages and the texts of all candidate duplicates and sources."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text").dropna()
    shared_seeds = _find_shared_seeds(texts, rules, workspace)
    pairs = (
        shared_seeds.filter("doc_id > source_id")
        .groupBy("doc_id", "source_id")
        .agg(*named(seeds="collect_list(struct(start, source_start))"))
        .selectExpr(
            "doc_id",
            "source_id",
            "seeds.start AS starts",
            "seeds.source_start AS sources",
        )
        .filter(
            f"array_max(starts) - array_min(starts) + {rules.seed_words} >= {rules.min_chain}"
        )
    )
    schema = "doc_id bigint, source_id bigint, chain_id int, matches array<array<int>>"
    chains = workspace.keep(
        map_slices(pairs, partial(_chain_pairs, rules=rules), schema, "starts")
    )

    seed_starts = shared_seeds.groupBy("doc_id").agg(
        *named(starts="collect_list(start)")
    )
    schema = "doc_id bigint, regions array<array<int>>"
    regions = workspace.keep(
        map_slices(
            seed_starts, partial(_find_candidate_regions, rules=rules), schema, "starts"
        )
    )

    candidate_ids = chains.selectExpr("explode(array(doc_id, source_id)) AS doc_id")
    candidate_ids = candidate_ids.union(regions.select("doc_id")).distinct()
    candidate_texts = workspace.keep(
        texts.join(with_shuffle_hash_hint(candidate_ids), "doc_id", "left_semi")
    )
    chains_with_pages = _with_pages(chains, candidate_texts, rules.min_words)
    passages = map_slices(
        chains_with_pages, partial(_align_chains, rules=rules), _PASSAGE_SCHEMA, "pages"
    )
    aligned = workspace.keep(passages.distinct())
    return (
        aligned.union(
            _find_exact_duplicates(candidate_texts, regions, aligned, rules, workspace)
        ),
        candidate_texts,
    )


def _find_shared_seeds(
    texts: DataFrame, rules: PassageRules, workspace: Workspace
) -> DataFrame:
    """Return the ``start`` and first occurrence of each seed found in multiple documents."""

    def join_first_occurrences(seeds: DataFrame, scratch: Workspace) -> DataFrame:
        aggs = named(
            source_id="min(doc_id)", source_start="min_by(start, doc_id)", n="count(*)"
        )
        first_seen = (
            seeds.filter("offered").groupBy("seed").agg(*aggs).filter("n > 1").drop("n")
        )
        shared_seeds = skew_join(seeds, scratch.keep(first_seen), "seed")
        return workspace.keep(
            shared_seeds.select("doc_id", "start", "source_id", "source_start")
        )

    schema = "doc_id bigint, start int, seed bigint, offered boolean"
    with Workspace(texts.sparkSession) as scratch:
        seeds = scratch.keep(
            map_slices(texts, partial(_select_seeds, rules=rules), schema)
        )
        bucket = pmod("seed", lit(rules.passes))
        matched = [
            join_first_occurrences(seeds.filter(bucket == i), scratch)
            for i in range(rules.passes)
        ]
    return reduce(DataFrame.union, matched)


def _select_seeds(batch: pa.RecordBatch, rules: PassageRules) -> Sequence:
    """Select the minimizer seeds of each text.

    When a k-mer repeats within a text, each repeat gets a distinct seed marked ``offered``
    (eligible as a source), so that repetitive passages align. Each repeat also emits the plain
    k-mer for lookup only, in case a source contains it just once.
    """
    words, offsets = hash_words(batch["text"])
    doc_idx, position = lengths_to_indices(np.diff(offsets))
    kmers = hash_ngrams(words, rules.seed_words)
    n_windows = max(len(kmers) - rules.window + 1, 0)
    min_hashes = kmers[:n_windows].copy()
    for shift in range(1, rules.window):
        np.minimum(min_hashes, kmers[shift : shift + n_windows], out=min_hashes)
    within_doc = doc_idx[:n_windows] == doc_idx[len(doc_idx) - n_windows :]
    is_seed = np.zeros(len(kmers), bool)
    for shift in range(rules.window):
        is_seed[shift : shift + n_windows] |= within_doc & (
            kmers[shift : shift + n_windows] == min_hashes
        )

    seed_idx = np.flatnonzero(is_seed)
    seed_idx = seed_idx[np.argsort(kmers[seed_idx], kind="stable")]
    is_first = np.ones(len(seed_idx), bool)
    is_first[1:] = (np.diff(kmers[seed_idx]) != 0) | (np.diff(doc_idx[seed_idx]) != 0)
    _, occurrence = lengths_to_indices(
        np.diff(np.flatnonzero(is_first), append=len(seed_idx))
    )
    repeat_idx = seed_idx[~is_first]
    seeds = np.append(
        kmers[seed_idx],
        combine(kmers[repeat_idx], occurrence[~is_first].astype(np.uint64)),
    )
    seed_idx = np.append(seed_idx, repeat_idx)
    source_mask = np.append(is_first, np.ones(len(repeat_idx), bool))
    order = np.argsort(seed_idx)
    seed_idx = seed_idx[order]
    return (
        batch["doc_id"].take(doc_idx[seed_idx]),
        position[seed_idx],
        seeds[order].view(np.int64),
        source_mask[order],
    )


def _chain_pairs(batch: pa.RecordBatch, rules: PassageRules) -> Sequence:
    def iter_chains() -> Iterator[tuple]:
        for doc_id, source_id, starts, source_starts in _rows(batch):
            seeds = zip(starts.tolist(), source_starts.tolist(), strict=True)
            matches = merge_seeds(seeds, rules.seed_words)
            chains = find_chains(
                matches, rules.seed_words, rules.gap_cost, rules.min_words
            )
            for chain_id, chain in enumerate(chains):
                if chain[-1].end - chain[0].start >= rules.min_chain:
                    yield doc_id, source_id, chain_id, chain

    return _rows_to_columns(iter_chains(), 4)


def _with_pages(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add the ``pages`` of both documents that lie within ``margin`` words of each chain."""
    chain_key = ["doc_id", "source_id", "chain_id"]
    first_match = "matches[0]"
    last_match = "element_at(matches, -1)"
    page_range_sql = (
        f"sequence(greatest({first_match}[side] - {margin}, 0) div {_PAGE_WORDS}, "
        f"({last_match}[side] + {last_match}[2] + {margin}) div {_PAGE_WORDS})"
    )
    page_refs = chains.selectExpr(
        "*", "posexplode(array(doc_id, source_id)) AS (side, owner)"
    )
    page_refs = page_refs.selectExpr(
        *chain_key, "side", "owner", f"explode({page_range_sql}) AS page"
    )
    pages = map_slices(texts, _paginate, "owner bigint, page bigint, words binary")
    pages_by_chain = (
        page_refs.join(pages, ["owner", "page"])
        .groupBy(*chain_key)
        .agg(*named(pages="sort_array(collect_list(struct(side, page, words)))"))
    )
    return chains.join(pages_by_chain, chain_key).drop("chain_id")


def _paginate(batch: pa.RecordBatch) -> Sequence:
    """Split each text into pages of 32-bit word hashes."""
    words, offsets = hash_words(batch["text"])
    doc_idx, page_idx = lengths_to_indices(-(-np.diff(offsets) // _PAGE_WORDS))
    page_offsets = np.append(offsets[doc_idx] + page_idx * _PAGE_WORDS, len(words))
    return (
        batch["doc_id"].take(doc_idx),
        page_idx,
        to_binary_array(words.astype(np.uint32), page_offsets),
    )


def _align_chains(batch: pa.RecordBatch, rules: PassageRules) -> Sequence:
    def iter_passages() -> Iterator[tuple]:
        for doc_id, source_id, matches, pages in _rows(batch):
            (base, words), (source_base, source_words) = _join_pages(
                pages, 0
            ), _join_pages(pages, 1)
            chain = [
                Match(*row)
                for row in (np.stack(matches) - (base, source_base, 0)).tolist()
            ]
            aligned = align(chain, words, source_words)
            for segment in find_similar_segments(
                aligned, rules.min_identity, rules.max_edit
            ):
                start = base + segment[0].start
                end = base + segment[-1].end
                if end - start >= rules.min_words:
                    source_start = source_base + segment[0].source_start
                    source_end = source_base + segment[-1].source_end
                    max_length = max(end - start, source_end - source_start)
                    identity = sum(match.length for match in segment) / max_length
                    yield doc_id, start, end, source_id, source_start, source_end, identity

    return _rows_to_columns(iter_passages(), 7)


def _join_pages(pages: Sequence[dict], side: int) -> tuple[int, list[int]]:
    """Concatenate one document's fetched pages and return their start offset and word hashes."""
    doc_pages = [page for page in pages if page["side"] == side]
    words = np.frombuffer(b"".join(page["words"] for page in doc_pages), np.uint32)
    return doc_pages[0]["page"] * _PAGE_WORDS, words.tolist()


def _find_candidate_regions(batch: pa.RecordBatch, rules: PassageRules) -> Sequence:
    """Find spans of at least ``min_words`` words that have a shared seed in every window.

    Identical text yields identical seeds, so both sides of an exact duplicate lie in such a span.
    """

    def iter_regions() -> Iterator[tuple]:
        for doc_id, starts in _rows(batch):
            starts = np.sort(starts)
            is_gap = np.diff(starts) > rules.window
            span_starts = np.maximum(
                starts[np.append(True, is_gap)] - rules.window + 1, 0
            )
            span_ends = (
                starts[np.append(is_gap, True)] + rules.seed_words + rules.window - 1
            )
            spans = np.column_stack((span_starts, span_ends))[
                span_ends - span_starts >= rules.min_words
            ]
            if len(spans):
                yield doc_id, spans.tolist()

    return _rows_to_columns(iter_regions(), 2)


def _find_exact_duplicates(
    texts: DataFrame,
    regions: DataFrame,
    aligned: DataFrame,
    rules: PassageRules,
    workspace: Workspace,
) -> DataFrame:
    """Return passages for duplicate runs of ``min_words`` words that ``aligned`` does not cover."""

    def join_first_occurrences(runs: DataFrame, scratch: Workspace) -> DataFrame:
        uncovered = runs.filter("uncut").select("doc_id", "start", "run")
        aggs = named(
            source_id="min(doc_id)", source_start="min_by(start, doc_id)", n="count(*)"
        )
        first_seen = (
            runs.filter("offered").groupBy("run").agg(*aggs).filter("n > 1").drop("n")
        )
        first_seen = first_seen.join(
            with_shuffle_hash_hint(uncovered.select("run").distinct()),
            "run",
            "left_semi",
        )
        duplicates = skew_join(uncovered, scratch.keep(first_seen), "run").filter(
            "doc_id > source_id"
        )
        return workspace.keep(duplicates.drop("run"))

    covered_spans = aligned.groupBy("doc_id").agg(
        *named(cuts="collect_list(array(start, end))")
    )
    texts_with_spans = texts.join(
        with_shuffle_hash_hint(
            regions.join(with_shuffle_hash_hint(covered_spans), "doc_id", "left")
        ),
        "doc_id",
    )
    schema = "doc_id bigint, start int, run bigint, offered boolean, uncut boolean"
    with Workspace(texts.sparkSession) as scratch:
        runs = scratch.keep(
            map_slices(texts_with_spans, partial(_hash_runs, rules=rules), schema)
        )
        bucket = pmod("run", lit(rules.passes))
        matched = [
            join_first_occurrences(runs.filter(bucket == i), scratch)
            for i in range(rules.passes)
        ]
    duplicates_by_doc = (
        reduce(DataFrame.union, matched)
        .groupBy("doc_id")
        .agg(*named(runs="collect_list(struct(start, source_id, source_start))"))
        .selectExpr(
            "doc_id", "runs.start AS starts", "runs.source_id", "runs.source_start"
        )
    )
    return map_slices(
        duplicates_by_doc, partial(_merge_runs, rules=rules), _PASSAGE_SCHEMA, "starts"
    )


def _hash_runs(batch: pa.RecordBatch, rules: PassageRules) -> Sequence:
    """Hash every run of ``min_words`` words within each text's ``regions``.

    A run's first occurrence in a text is marked ``offered`` (eligible as a source), even if it is
    removed there. A run is marked ``uncut`` if any of its words lies outside the text's ``cuts``.
    """
    words, offsets = hash_words(batch["text"])
    doc_idx, position = lengths_to_indices(np.diff(offsets))
    is_run_start = np.zeros(len(words), bool)
    keep_mask = np.ones(len(words), bool)
    for row_idx, (regions, covered_spans) in enumerate(
        _rows(batch.select(["regions", "cuts"]))
    ):
        doc_start, doc_end = offsets[row_idx : row_idx + 2]
        for start, end in regions:
            n_runs = max(min(end, doc_end - doc_start) - start - rules.min_words + 1, 0)
            is_run_start[doc_start + start : doc_start + start + n_runs] = True
        for start, end in () if covered_spans is None else covered_spans:
            keep_mask[doc_start + start : doc_start + end] = False

    run_hashes = hash_ngrams(words, rules.min_words)
    run_idx = np.flatnonzero(is_run_start)
    sorted_idx = run_idx[np.argsort(run_hashes[run_idx], kind="stable")]
    source_mask = np.ones(len(words), bool)
    source_mask[sorted_idx[1:]] = (np.diff(run_hashes[sorted_idx]) != 0) | (
        np.diff(doc_idx[sorted_idx]) != 0
    )
    keep_cumsum = lengths_to_offsets(keep_mask)
    is_uncovered = keep_cumsum[run_idx + rules.min_words] > keep_cumsum[run_idx]
    return (
        batch["doc_id"].take(doc_idx[run_idx]),
        position[run_idx],
        run_hashes[run_idx].view(np.int64),
        source_mask[run_idx],
        is_uncovered,
    )


def _merge_runs(batch: pa.RecordBatch, rules: PassageRules) -> Sequence:
    """Merge each document's duplicate runs into the fewest passages that cover all their words."""

    def iter_passages() -> Iterator[tuple]:
        for doc_id, *columns in _rows(batch):
            runs_by_source = defaultdict(list)
            for start, source_id, source_start in np.column_stack(columns).tolist():
                runs_by_source[source_id].append((start, source_start))
            merged = sorted(
                (
                    match.start,
                    match.end,
                    source_id,
                    match.source_start,
                    match.source_end,
                )
                for source_id, runs in runs_by_source.items()
                for match in merge_seeds(runs, rules.min_words)
            )
            min_cover: list[tuple] = []
            for start, end, *source in merged:
                if not min_cover or end > min_cover[-1][1]:
                    if len(min_cover) > 1 and start <= min_cover[-2][1]:
                        min_cover.pop()
                    min_cover.append((start, end, *source))
            yield from ((doc_id, *passage, 1.0) for passage in min_cover)

    return _rows_to_columns(iter_passages(), 7)


def _remove_passages(batch: pa.RecordBatch) -> Sequence:
    def iter_remainders() -> Iterator[tuple]:
        for doc_id, text, starts, ends in _rows(batch):
            data = np.frombuffer(text, np.uint8)
            word_starts, _ = word_spans(data, np.array([0]))
            keep_mask = np.ones(len(word_starts), bool)
            for start, end in zip(starts, ends, strict=True):
                keep_mask[start:end] = False
            lengths = np.diff(word_starts, prepend=0, append=len(data))
            remainder = data[np.repeat(np.append(keep_mask.any(), keep_mask), lengths)]
            yield doc_id, np.count_nonzero(~keep_mask), remainder.tobytes()

    return _rows_to_columns(iter_remainders(), 3)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False) for column in batch.columns),
        strict=True,
    )


def _rows_to_columns(rows: Iterator[tuple], n_columns: int) -> list[Sequence]:
    return [list(column) for column in zip(*rows, strict=True)] or [[]] * n_columns
