"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Training is distributed using iterative parameter mixing (McDonald et al., NAACL 2010). Examples are
partitioned into shards once. In each epoch, every shard runs FTRL-proximal from the same state and
Spark averages the resulting states. The model stores only the weights that are nonzero after L1
regularization. It is broadcast, so scoring is one pass with no shuffle.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from ringrank.functions.columns import named
from ringrank.llm.arrays import to_flat_bytes
from ringrank.llm.ftrl import Ftrl, sigmoid
from ringrank.llm.runtime import Workspace, map_slices, slice_batches
from ringrank.llm.words import ALPHANUMERIC, combine, hash_binary_values, split_words
from ringrank.sources.literals import create_literal_df
from ringrank.workers import ship_package

logger = logging.getLogger(__name__)

# Distances between paired words: bigrams, then skip-grams that skip one and two words.
_WORD_PAIR_DISTANCES = (1, 2, 3)
# Each word's prefix serves as an approximate stem, so inflected forms share a feature.
_STEM_BYTES = 4
_BIAS_INDEX = 0
# Shard states are split into this many blocks, which are averaged in parallel.
_BLOCKS = 256
_VALID_TEXT = "make_valid_utf8(text) AS text"
_MODEL_SCHEMA = "hash_bits int, features array<int>, weights array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        hash_bits: Use ``2 ** hash_bits`` features. This bounds the model and optimizer state size.
        max_examples: Maximum number of labelled documents. Larger inputs are sampled by id hash.
        shard_examples: Approximate number of examples per task in each epoch.
    """

    rule: Ftrl = Ftrl()
    hash_bits: int = 22
    epochs: int = 4
    max_examples: int = 500_000
    shard_examples: int = 12_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores nonzero weights and their feature indices."""

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the document-level toxicity probability.

        The score depends only on the text. Null text or text without words gets the base rate.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Sequence:
            return batch["doc_id"], broadcast_model.value.probabilities(batch["text"])

        texts = docs.selectExpr("bigint(doc_id) AS doc_id", _VALID_TEXT)
        return map_slices(texts, score_batch, "doc_id bigint, score double")

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        rows, features = _hash_features(texts, self.hash_bits)
        has_weight = np.zeros(1 << self.hash_bits, bool)
        has_weight[self.features] = True
        mask = has_weight[features]
        rows, features, values = _compute_log_term_frequencies(
            rows[mask], features[mask]
        )
        terms = values * self.weights[np.searchsorted(self.features, features)]
        return sigmoid(np.bincount(rows, terms, minlength=len(texts)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = (self.hash_bits, self.features, self.weights)
        create_literal_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        hash_bits, features, weights = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(
            hash_bits, np.array(features, np.int32), np.array(weights, np.float32)
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other label values and labels with no matching document are ignored. A document with conflicting
    labels is treated as toxic, and documents with duplicate ids each count as an example. With no
    examples, a warning is logged and the model is empty and scores every text 0.5. The result does
    not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sampled_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named(toxic="int(max(toxic))"))
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_examples)
    )
    state = np.zeros((2, 1 << config.hash_bits), np.float32)
    weights = np.zeros_like(state[0])
    with Workspace(spark) as workspace, Workspace(spark) as state_workspace:
        examples = workspace.keep(
            docs.selectExpr("doc_id", _VALID_TEXT).join(
                broadcast(sampled_labels), "doc_id"
            )
        )
        num_examples, num_classes = examples.selectExpr(
            "count(*)", "count(DISTINCT toxic)"
        ).first()
        if num_classes < 2:
            logger.warning(
                "the %d examples do not include both toxic and clean texts",
                num_examples,
            )
        num_shards = max(1, math.ceil(num_examples / config.shard_examples))
        shard_id = expr(f"int(pmod(xxhash64(doc_id, text), {num_shards}))")
        sharded = examples.repartitionById(num_shards, shard_id).persist()
        try:
            for epoch in range(config.epochs if num_examples else 0):
                state = _train_epoch(sharded, state, epoch, config, state_workspace)
                # Average over all epochs but the first to reduce sensitivity to the last examples.
                weights += (config.rule.weights(*state) - weights) / max(epoch, 1)
        finally:
            sharded.unpersist()
    if num_classes == 2:
        # Correct the bias for class weighting, which multiplies all odds by positive_weight.
        weights[_BIAS_INDEX] -= math.log(config.rule.positive_weight)
    features = np.flatnonzero(weights).astype(np.int32)
    return ToxicityModel(config.hash_bits, features, weights[features])


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    epoch: int,
    config: TrainingConfig,
    workspace: Workspace,
) -> np.ndarray:
    """Run one training pass on each partition of ``examples`` and average the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in slice_batches(batches):
            vectors = build_feature_vectors(batch["text"], config.hash_bits)
            for vector, label in zip(vectors, batch["toxic"].to_pylist(), strict=True):
                config.rule.learn(local_state, *vector, label)
        blocks = [
            block.tobytes() for block in np.array_split(local_state.ravel(), _BLOCKS)
        ]
        yield pa.record_batch({"block": np.arange(_BLOCKS), "values": blocks})

    def average_block(block: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(buffer, np.float32) for buffer in block["values"].to_pylist()
        ]
        mean = np.mean(values, axis=0, dtype=np.float64).astype(np.float32)
        return pa.table({"block": block["block"][:1], "values": [mean.tobytes()]})

    schema = "block bigint, values binary"
    averaged_blocks = workspace.supersede(
        examples.sortWithinPartitions(
            expr(f"xxhash64({epoch}, doc_id, crc32(binary(text)))")
        )
        .mapInArrow(train_partition, schema)
        .groupBy("block")
        .applyInArrow(average_block, schema)
    ).toArrow()
    broadcast_state.destroy()
    data, _ = to_flat_bytes(averaged_blocks.sort_by("block")["values"].combine_chunks())
    return data.view(np.float32).reshape(state.shape)


def build_feature_vectors(
    texts: pa.Array, hash_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature indices and their values, including the bias term."""
    rows, features, values = _compute_log_term_frequencies(
        *_hash_features(texts, hash_bits)
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
    return [
        (features[start:end], values[start:end]) for start, end in pairwise(offsets)
    ]


def _hash_features(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of every word, stem, word pair and bias term.

    The upper half of the feature space is reserved for word pairs. There are so many pairs that a
    long, non-toxic text would otherwise often have a hash collision with a toxic word.
    """
    tokens, offsets = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    token_ids = tokens.indices.to_numpy()
    words = hash_binary_values(tokens.dictionary)[token_ids]
    stems = pc.binary_slice(tokens.dictionary, 0, _STEM_BYTES).dictionary_encode()
    stems = combine(hash_binary_values(stems.dictionary), 0)[
        stems.indices.to_numpy()[token_ids]
    ]
    all_rows = np.arange(len(texts), dtype=np.int32)
    word_rows = np.repeat(all_rows, np.diff(offsets))

    shift = 65 - hash_bits
    pair_offset = 1 << (hash_bits - 1)
    unigrams = (
        np.maximum(np.int32(hashes >> shift), _BIAS_INDEX + 1)
        for hashes in (words, stems)
    )
    rows = [all_rows, word_rows, word_rows]
    features = [np.full_like(all_rows, _BIAS_INDEX), *unigrams]
    for distance in _WORD_PAIR_DISTANCES:
        same_row = word_rows[:-distance] == word_rows[distance:]
        pairs = combine(words[:-distance] + distance, words[distance:])[same_row]
        rows.append(word_rows[distance:][same_row])
        features.append(np.int32(pairs >> shift) + pair_offset)
    return np.concatenate(rows), np.concatenate(features)


def _compute_log_term_frequencies(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (row, feature) pair with its log term frequency, ``1 + ln(count)``."""
    pairs = np.sort(rows.astype(np.int64) << 32 | features)
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
    return pairs >> 32, pairs & 0xFFFFFFFF, 1 + np.log(counts, dtype=np.float32)
