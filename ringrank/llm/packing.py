"""Pack documents into fixed-length training sequences that follow a target source mixture.

Each source is a queue of tokens, with its documents in shuffled order. Queues are scheduled by
deficit round-robin (Shreedhar and Varghese, 1996): in each round a queue is credited with its share
of one window, emits as many whole packets as its credit allows, and carries the rest over as its
deficit. The resulting token stream is split into windows, so only the final one needs padding.

A queue's cumulative output after ``r`` rounds is ``r`` quanta rounded down to whole packets. Each
task can therefore compute the deficits carried over from all earlier windows and partitions, and
place its documents exactly where a sequential scheduler would.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from ringrank.functions.columns import named
from ringrank.llm.arrays import (
    to_binary_array,
    lengths_to_indices,
    to_flat_bytes,
    lengths_to_offsets,
)
from ringrank.llm.offsets import with_offsets
from ringrank.llm.runtime import map_slices
from ringrank.llm.tokens import VALID_TEXT, Tokenizer
from ringrank.sources.literals import create_literal_df
from ringrank.storage.scratch import materialize

# Credits are fixed-point fractions of a packet, so that every task computes the same deficits.
CREDITS_PER_PACKET = 1 << 20
_ENCODED_SCHEMA = "doc_id bigint, source string, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Sequence length and source mixture settings for packing.

    Attributes:
        window: Tokens per sequence.
        weights: Target source proportions, maintained until a source is exhausted. Unlisted
            sources share one queue with weight ``other_weight``. By default each source is
            weighted by its token count, so that all are exhausted at the same time.
        packet: Number of tokens a queue emits at once. Larger packets split documents less often,
            but let individual windows deviate further from the target proportions.
        max_queues: Number of largest sources that get a dedicated queue when ``weights`` is unset.
            The remaining sources and documents with a null source share one queue.
    """

    window: int = 2_048
    weights: Mapping[str, float] | None = None
    other_weight: float = 1e-6
    packet: int = 32
    max_queues: int = 256

    def __post_init__(self) -> None:
        if (
            min(
                self.window,
                self.packet,
                self.other_weight,
                *(self.weights or {}).values(),
            )
            <= 0
        ):
            raise ValueError("the window, the packet and all weights must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    separator_id: int,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Tokenize each row, append ``separator_id``, and split the tokens into sequence pieces.

    Each piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. It also carries its ``source`` and its ``ids``
    as little-endian 32-bit integers. Sequence ids are zero-based; all but the last are full.

    Null or empty text yields only the separator. Duplicate rows and rows with a null id are packed
    like any other. The result does not depend on how the input is partitioned.
    """
    stored_as = np.dtype(
        "<u2" if max(tokenizer.highest_id, separator_id) < 1 << 16 else "<u4"
    )

    def encode(batch: pa.RecordBatch) -> Sequence:
        ids, offsets = tokenizer.codec().encode(batch["text"])
        ids = np.insert(ids.astype(stored_as), offsets[1:], separator_id)
        lengths = np.diff(offsets) + 1
        return (
            batch["doc_id"],
            batch["source"],
            lengths,
            to_binary_array(ids, lengths_to_offsets(lengths)),
        )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", VALID_TEXT
    )
    tokens = map_slices(texts, encode, _ENCODED_SCHEMA)
    tokens = materialize(tokens.selectExpr("*", "xxhash64(ids) AS content"))

    sources, schedule = _build_schedule(tokens, mixture)
    queues = create_literal_df(
        docs.sparkSession, enumerate(sources), "queue int, source string"
    )
    queued = tokens.join(broadcast(queues), "source", "left").fillna(
        {"queue": len(sources)}
    )
    queued = with_offsets(
        queued, "queue", ["doc_id", "content", "source"], "doc_tokens"
    )
    split_batch = partial(
        _split_documents, schedule=schedule, window=mixture.window, stored_as=stored_as
    )
    return map_slices(queued, split_batch, _PIECE_SCHEMA, bulk="ids")


def assemble_sequences(pieces: DataFrame, window: int, padding_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and ``ids`` as a padded binary value."""
    padding_hex = padding_id.to_bytes(4, "little").hex()
    concat_sql = "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *named(
                n_tokens="sum(length)",
                parts="sort_array(collect_list(struct(offset, ids)))",
            )
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concat_sql}, {4 * window}, X'{padding_hex}') AS ids",
        )
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin over queues of ``totals`` tokens with ``quanta`` credits per round."""

    totals: np.ndarray
    quanta: np.ndarray
    packet: int

    def round_of(self, queue: np.ndarray | int, token_offset: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the packet containing a token."""
        return (
            (token_offset // self.packet + 1) * CREDITS_PER_PACKET - 1
        ) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        total = self.totals[queue]
        total_credits = (
            np.minimum(rounds, self.round_of(queue, total) + 1) * self.quanta[queue]
        )
        return np.minimum(total_credits // CREDITS_PER_PACKET * self.packet, total)

    def position(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Return a token's offset in the interleaved output of all queues."""
        rounds = self.round_of(queue, token_offset)
        position = token_offset.copy()
        for other in range(len(self.totals)):
            position += np.where(
                queue == other, 0, self.sent(other, rounds + (other < queue))
            )
        return position


def _build_schedule(
    tokens: DataFrame, mixture: MixtureConfig
) -> tuple[list[str], DeficitRoundRobin]:
    """Return the sources with dedicated queues and the schedule; the rest share its last queue."""
    source_totals = (
        tokens.groupBy("source").agg(*named(total="sum(doc_tokens)")).dropna()
    )
    if mixture.weights is None:
        dedicated = source_totals.orderBy(desc("total"), "source").limit(
            mixture.max_queues
        )
    else:
        dedicated = source_totals.filter(col("source").isin(*mixture.weights))
    dedicated = dict(sorted(dedicated.collect()))
    total_tokens = tokens.selectExpr("coalesce(sum(doc_tokens), 0)").first()[0]
    weights = totals = [*dedicated.values(), total_tokens - sum(dedicated.values())]
    if mixture.weights is not None:
        weights = [
            *map(mixture.weights.get, dedicated),
            mixture.other_weight if totals[-1] else 0,
        ]
    round_credits = mixture.window / mixture.packet * CREDITS_PER_PACKET
    quanta = [
        max(1, math.ceil(weight / (sum(weights) or 1) * round_credits))
        for weight in weights
    ]
    return list(dedicated), DeficitRoundRobin(
        np.array(totals), np.array(quanta), mixture.packet
    )


def _split_documents(
    batch: pa.RecordBatch, schedule: DeficitRoundRobin, window: int, stored_as: np.dtype
) -> Sequence:
    """Split documents at round-robin turn boundaries, then at window boundaries."""
    queue, doc_start, doc_tokens = (
        batch[name].to_numpy() for name in ("queue", "offset", "doc_tokens")
    )
    doc_last = doc_start + doc_tokens - 1
    packet = schedule.packet
    first_round = schedule.round_of(queue, doc_start)
    # A high-weight queue gets one turn per round; a low-weight queue gets one turn per packet.
    extra_turns = np.minimum(
        schedule.round_of(queue, doc_last) - first_round,
        doc_last // packet - doc_start // packet,
    )
    doc_idx, split_idx = lengths_to_indices(extra_turns + 1)
    queue = queue[doc_idx]
    round_start = schedule.sent(queue, first_round[doc_idx] + split_idx)
    start = np.maximum.reduce(
        [
            doc_start[doc_idx],
            round_start,
            (doc_start[doc_idx] // packet + split_idx) * packet,
        ]
    )
    end = np.minimum(
        schedule.sent(queue, schedule.round_of(queue, start) + 1), doc_last[doc_idx] + 1
    )

    global_start = schedule.position(queue, start)
    global_end = global_start + end - start
    turn_idx, split_idx = lengths_to_indices(
        (global_end - 1) // window - global_start // window + 1
    )
    sequence_id = global_start[turn_idx] // window + split_idx
    piece_start = np.maximum(global_start[turn_idx], sequence_id * window)
    length = np.minimum(global_end[turn_idx], (sequence_id + 1) * window) - piece_start
    doc_idx = doc_idx[turn_idx]
    ids = to_flat_bytes(batch["ids"])[0].view(stored_as).astype("<u4")
    return (
        batch["doc_id"].take(doc_idx),
        batch["source"].take(doc_idx),
        start[turn_idx] - doc_start[doc_idx] + piece_start - global_start[turn_idx],
        length,
        doc_tokens[doc_idx],
        sequence_id,
        piece_start % window,
        to_binary_array(ids, lengths_to_offsets(length)),
    )
