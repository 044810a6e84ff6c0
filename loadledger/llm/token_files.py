"""Store a corpus as a single stream of token ids in grammar-compressed shards.

The directory contains two Parquet tables, so Spark's commit protocol handles task retries and any
file system is supported:

``shards``
    One row per shard, with its document ids, their token counts and a Re-Pair grammar. The
    grammar's ``left``, ``right``, ``lengths`` and ``sequence`` columns are binary: a one-byte
    header giving the width in bytes, followed by little-endian unsigned integers of that width.
``index``
    Each shard's ``start`` offset in the stream and its ``n_tokens``. This table is written last.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, monotonically_increasing_id

from loadledger.llm.arrays import lengths_to_offsets, to_lists
from loadledger.llm.encoding import Encoder
from loadledger.llm.frames import BroadcastValue, freeing_shuffles, select_hashed_texts
from loadledger.llm.grammar import Grammar, compress
from loadledger.llm.words import chunks
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.ordering import with_preceding_sums
from loadledger.sources.files import join_path, literal_path

_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "doc_ids array<long>, doc_tokens array<long>, n_tokens long, terminals long, "
    + ", ".join(f"{name} binary" for name in _ARRAYS)
)
# Rows are large, so the Parquet writer must check its buffer size after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pack(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def _read_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar(
                shard["terminals"], *(_unpack(shard[name]) for name in _ARRAYS)
            )


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token stream stored under ``path``."""

    spark: SparkSession
    path: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(join_path(self.path, name)))

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_file: str | None = None,
        shard_bytes: int = 1 << 20,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write in ascending ``doc_id`` order.

        Null text is treated as empty and produces only ``end_id``. All rows are written, including
        duplicates. Null ids sort first, and ties on id are broken by text hash. Each shard holds
        about ``shard_bytes`` of text, but longer texts are never split. Other columns are ignored,
        and empty input produces an empty stream. The directory must not already contain a stream.
        """
        tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        encoder = BroadcastValue(self.spark, Encoder(tokenizer_json))

        def encode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, shard_bytes):
                ids, counts = encoder.value.encode(chunk["text"])
                ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id)
                grammar = compress(ids)
                yield pa.record_batch(
                    {
                        "doc_ids": to_lists(chunk["doc_id"], np.array([len(chunk)])),
                        "doc_tokens": to_lists(counts + 1, np.array([len(chunk)])),
                        "n_tokens": [len(ids)],
                        "terminals": [grammar.terminals],
                    }
                    | {name: [_pack(getattr(grammar, name))] for name in _ARRAYS}
                )

        shards = (
            select_hashed_texts(docs)
            .orderBy("doc_id", "text_hash")
            .mapInArrow(encode_shards, _SHARD_SCHEMA)
        )
        shards_with_ids = shards.withColumn("shard", monotonically_increasing_id())
        with freeing_shuffles(self.spark):
            shards_with_ids.write.options(**_SMALL_ROW_GROUPS).parquet(
                join_path(self.path, "shards")
            )
        encoder.release()
        shard_sizes = self._table("shards").select("shard", "n_tokens")
        index_df = with_preceding_sums(
            shard_sizes, [], ["shard"], {"start": col("n_tokens")}
        )
        index_df.write.parquet(join_path(self.path, "index"))

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column with one little-endian unsigned 32-bit integer per token.
        """

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _read_grammars(batches):
                offsets = lengths_to_offsets(np.array(shard["doc_tokens"]))
                ids = np.split(
                    grammar.expand().astype("<u4", copy=False), offsets[1:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [doc_token_ids.tobytes() for doc_token_ids in ids],
                    }
                )

        shards_with_offsets = self._table("shards").join(
            broadcast_if_small(self._starts()), "shard"
        )
        return shards_with_offsets.mapInArrow(
            decode_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _starts(self) -> DataFrame:
        end = col("start") + col("n_tokens")
        return self._table("index").select("shard", "start", end.alias("end"))

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)`` as rows of a ``start`` offset and an ``ids`` array.

        Only shards that overlap the range are read, and only symbols within it are expanded.
        """

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _read_grammars(batches):
                slice_start = max(start, shard["start"])
                ids = grammar.expand(
                    slice_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {"start": [slice_start], "ids": [ids.astype(np.int64)]}
                )

        overlaps = greatest("start", lit(start)) < least("end", lit(stop))
        overlapping_shards = broadcast_if_small(self._starts().filter(overlaps))
        min_shard, max_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards = self._table("shards").filter(
            col("shard").between(min_shard, max_shard)
        )
        return shards.join(overlapping_shards, "shard").mapInArrow(
            decode_range, "start long, ids array<long>"
        )
