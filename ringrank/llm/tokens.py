"""Encode documents as token ids and decode them. Each operation is one pass with no shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence
from os import PathLike
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ringrank.llm.byte_level import ByteLevelCodec, validate_tokenizer_spec, load_codec
from ringrank.llm.runtime import map_slices

# Spark strings can contain arbitrary bytes, but the tokenizer requires valid Unicode.
VALID_TEXT = "make_valid_utf8(text) AS text"


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a ``tokenizers`` file on the driver and broadcast.

    Token ids match the library's output with ``add_special_tokens=False``: nothing is added,
    truncated or padded, and special token strings in the text are encoded as those tokens. Rows are
    processed independently, so ``doc_id`` may be null or duplicated. Null or empty text produces
    no tokens.

    Raises:
        ValueError: If the file defines an unsupported tokenizer type.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        validate_tokenizer_spec(spec)
        added_ids = (token["id"] for token in spec["added_tokens"])
        self.highest_id = max(*spec["model"]["vocab"].values(), *added_ids)
        self._definition = spark.sparkContext.broadcast(definition)

    def codec(self) -> ByteLevelCodec:
        """Return the codec for use inside a Spark task."""
        return load_codec(self._definition.value)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning its ``doc_id`` and token ``ids``."""

        def encode_batch(batch: pa.RecordBatch) -> Sequence:
            return batch["doc_id"], self._id_lists(batch)

        return map_slices(_texts(docs), encode_batch, "doc_id bigint, ids array<int>")

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

        A null list is treated as empty, null and unknown ids are skipped, and incomplete UTF-8
        sequences decode to U+FFFD.
        """

        def decode_batch(batch: pa.RecordBatch) -> Sequence:
            return batch["doc_id"], self.codec().decode(batch["ids"])

        df = tokens.selectExpr("bigint(doc_id) AS doc_id", "ids")
        return map_slices(df, decode_batch, "doc_id bigint, text string", bulk="ids")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the ``encode`` output plus the ``decoded`` text, to verify it is lossless."""

        def round_trip_batch(batch: pa.RecordBatch) -> Sequence:
            ids = self._id_lists(batch)
            return batch["doc_id"], ids, self.codec().decode(ids)

        return map_slices(
            _texts(docs),
            round_trip_batch,
            "doc_id bigint, ids array<int>, decoded string",
        )

    def _id_lists(self, batch: pa.RecordBatch) -> pa.ListArray:
        ids, offsets = self.codec().encode(batch["text"])
        return pa.ListArray.from_arrays(offsets, ids)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", VALID_TEXT)
