"""Encode DataFrames of text to SentencePiece token ids and decode them, each in a single pass without a shuffle."""

import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    split_by_weight,
    broadcast_model,
    slice_batches_by_bytes,
)
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.viterbi import PieceCodec

DEFAULT_MODEL = "piece_bpe_32k.model"
# The codec uses about 16x this much memory; smaller batches repeat the search for the same words more often.
TEXT_BYTES_PER_BATCH = 3 << 20
_IDS_PER_BATCH = 1 << 21


def load_codec(spark: SparkSession, model_path: str | None = None) -> PieceCodec:
    """Load a codec from a model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    Local paths are read on the driver and never opened by executors. URIs are read through Spark.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if "://" in model_path:
        return PieceCodec(
            PieceModel.parse(
                bytes(
                    spark.read.format("binaryFile").load(model_path).first()["content"]
                )
            )
        )
    return PieceCodec(PieceModel.parse(Path(model_path).read_bytes()))


def encode_texts(
    documents: DataFrame, codec: PieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each full ``text``, returning the ``keep`` columns, ``token_ids``, ``n_tokens`` and ``round_trips``.

    The ids match SentencePiece's output, without BOS or EOS tokens. Null or empty text has no tokens, and duplicate
    rows are encoded identically. ``round_trips`` is true if decoding reproduces the text, treating null as empty.
    It is false only if the text contains U+2581, which SentencePiece treats as a space, or an out-of-vocabulary
    character with no byte fallback. Only ``text`` and the ``keep`` columns are read.
    """
    broadcast_codec = broadcast_model(documents.sparkSession, codec)
    token_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens long, round_trips boolean"
    )
    keep = [name for name in keep if name not in token_schema.names]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            ids = broadcast_codec.value.encode(chunk["text"])
            round_trips = pc.equal(
                broadcast_codec.value.decode(ids), chunk["text"].fill_null("")
            )
            columns = [
                *chunk.select(keep).columns,
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trips,
            ]
            yield pa.record_batch(columns, [*keep, *token_schema.names])

    schema = StructType([*documents.select(keep).schema, *token_schema])
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(encode, schema)


def decode_tokens(
    sequences: DataFrame, codec: PieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and ``text``.

    A null or empty sequence decodes to an empty string. BOS and EOS tokens are dropped, null or out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_codec = broadcast_model(sequences.sparkSession, codec)
    keep = [name for name in keep if name != "text"]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_weight(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                _IDS_PER_BATCH,
            ):
                chunk = batch.slice(start, stop - start)
                yield chunk.select(keep).append_column(
                    "text", broadcast_codec.value.decode(chunk["token_ids"])
                )

    schema = sequences.select(*keep, lit("").alias("text")).schema
    return sequences.select(*dict.fromkeys([*keep, "token_ids"])).mapInArrow(
        decode, schema
    )
