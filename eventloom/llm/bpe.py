"""Byte-level byte-pair encoding (BPE) using a global shuffle of distinct words, with join-based decoding.

1. Texts are split into pre-tokens, here called words, and grouped into dictionary-encoded blocks. A
   block stores each distinct word once, plus the dictionary index (slot) of the word at every position.
2. The dictionaries are exploded and shuffled by word, so each distinct word in the corpus is encoded
   exactly once. A word is shuffled once per block rather than once per occurrence, which avoids hot keys.
3. The token ids are joined back to their blocks, which are not shuffled, and restored to text order.
"""

import array
import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    get_offsets_and_bytes,
    iter_chunk_slices,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.workspace import (
    materialize_bucketed,
    materialize,
    create_small_dataframe,
)

# The pre-tokenization pattern used to build the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1 << 20
BLOCK_BYTES = 32 << 20

_DOCUMENTS_PER_BATCH = 256
# An extra row costs far more than a broadcast lookup, so each row holds several ids.
_IDS_PER_RUN = 8


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
            )

    @classmethod
    def read(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a file of base64 tokens and their ranks from a local ``folder``, by default ``$TOKENIZER_DIR``."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = DOC_ID,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each document as ``token_ids``, without special tokens.

    Null or empty text yields no tokens. Documents are never split across blocks, so one longer than
    ``block_bytes`` produces a larger block. Duplicate rows are preserved. Empty input yields no rows.
    """
    texts = docs.select(pack_passthrough_columns(keep), sanitize_text())
    passthrough_type = texts.schema[PASSTHROUGH_COLUMN].dataType
    pattern = vocabulary.pattern
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    id_type = "H" if max(vocabulary.ranks.values()) < 1 << 16 else "I"

    block_schema = StructType.fromDDL(
        "block long, words array<string>, word_counts array<int>"
    )
    block_schema.add(PASSTHROUGH_COLUMN, ArrayType(passthrough_type)).add(
        "slots", BinaryType()
    )
    pretokenized = texts.mapInArrow(
        lambda batches: _pretokenize_blocks(batches, pattern, block_bytes), block_schema
    )
    blocks = materialize_bucketed(pretokenized, ["block"], "word-blocks")
    encoded_words = (
        blocks.select(
            F.col("block").alias("home"), F.posexplode("words").alias("slot", "word")
        )
        # Range partitioning keeps sorted words with common prefixes adjacent, so the shuffle compresses well.
        .repartitionByRange("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            lambda batches: _encode_words(batches, ranks.value, id_type),
            "home long, slot int, ids binary",
        )
    )
    output_schema = StructType().add(
        PASSTHROUGH_COLUMN, blocks.schema[PASSTHROUGH_COLUMN].dataType.elementType
    )
    documents = (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(encoded_words.groupBy("home"))
        .applyInArrow(
            lambda block, block_words: _reassemble_documents(
                block, block_words, id_type
            ),
            output_schema.add("token_ids", ArrayType(IntegerType())),
        )
    )
    return unpack_passthrough_columns(documents, "token_ids")


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null or empty array yields empty bytes, and an array with a null or unknown id yields null.
    Duplicate rows are preserved. Empty input yields no rows.

    The ids are exploded into short runs, and each position in a run is joined to the token lookup table.
    That table has at most ``MAX_TOKENS`` rows and is broadcast once. A broadcast join preserves row
    order, so the runs are reassembled without a shuffle.
    """
    token_table = create_small_dataframe(
        encoded.sparkSession,
        list(vocabulary.ranks.items()),
        {"piece": "binary", "id": "int"},
    )
    token_table = materialize(token_table, "token-bytes")
    positions = range(_IDS_PER_RUN)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_RUN)
    )
    exploded_runs = F.posexplode(
        F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_RUN))
    )
    id_lists = encoded.select(
        pack_passthrough_columns(keep), F.coalesce("token_ids", F.array()).alias("ids")
    )
    runs = id_lists.select(
        PASSTHROUGH_COLUMN,
        F.size("ids").alias("total"),
        exploded_runs.alias("number", "run"),
    )
    for position in positions:
        tokens = F.broadcast(token_table.toDF(f"piece_{position}", f"id_{position}"))
        runs = runs.join(
            tokens, F.get("run", position) == F.col(f"id_{position}"), "left"
        )
    pieces = (
        F.when(F.size("run") > position, F.col(f"piece_{position}")).otherwise(
            F.lit(b"")
        )
        for position in positions
    )
    is_last = (F.col("number") + 1) * _IDS_PER_RUN >= F.col("total")
    decoded_runs = runs.select(
        F.when(is_last, F.col(PASSTHROUGH_COLUMN)).alias(PASSTHROUGH_COLUMN),
        F.concat(*pieces).alias("decoded"),
    )
    return unpack_passthrough_columns(
        decoded_runs.mapInArrow(_concatenate_runs, decoded_runs.schema), "decoded"
    )


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids in O(n log n) by merging adjacent parts, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list indexed by start offset: each part's end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size - 1))
    heap = [
        (rank, offset, offset + 2)
        for offset in range(size - 1)
        if (rank := ranks.get(word[offset : offset + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := ranks.get(word[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], end))
        if end < size:
            previous[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pretokenize_blocks(
    batches: Iterable[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_indexed_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            for row_slice in iter_chunk_slices(
                batch["text"], max(block_bytes // 16, 1)
            ):
                yield bytes_read // block_bytes, batch[row_slice]
                bytes_read += batch[row_slice].nbytes

    for block_index, chunks in groupby(iter_indexed_chunks(), key=lambda item: item[0]):
        block_id = block_index << 32 | TaskContext.get().partitionId()
        yield _build_block(block_id, (chunk for _, chunk in chunks), pattern)


def _build_block(
    block_id: int, chunks: Iterable[pa.RecordBatch], pattern: str
) -> pa.RecordBatch:
    splitter = regex.compile(pattern)
    word_to_index = defaultdict(count().__next__)
    word_indices = array.array("I")
    word_counts = []
    passthrough = []
    for chunk in chunks:
        # Copy the column, because a slice would keep the chunk's texts in memory.
        passthrough.append(pa.concat_arrays([chunk[PASSTHROUGH_COLUMN]]))
        for text in chunk["text"].to_pylist():
            words = splitter.findall(text)
            word_indices.extend(map(word_to_index.__getitem__, words))
            word_counts.append(len(words))
    distinct_words = pa.array(list(word_to_index), pa.string())
    sort_order = pc.sort_indices(distinct_words).to_numpy()
    slots = np.argsort(sort_order).astype(np.uint32)[np.asarray(word_indices)]
    list_values = {
        "words": distinct_words.take(sort_order),
        "word_counts": pa.array(word_counts, pa.int32()),
        PASSTHROUGH_COLUMN: pa.concat_arrays(passthrough),
    }
    list_columns = {
        column: pa.ListArray.from_arrays([0, len(values)], values)
        for column, values in list_values.items()
    }
    return pa.record_batch(
        {"block": [block_id], **list_columns, "slots": [_pack_slots(slots)]}
    )


def _pack_slots(slots: np.ndarray) -> bytes:
    """Serialize the distinct slots in frequency order, followed by the frequency rank at each position.

    Bytes are grouped by significance (byte shuffling) to improve compression.
    """
    by_frequency = np.argsort(-np.bincount(slots), kind="stable").astype("<u4")
    values = np.concatenate(
        [by_frequency, np.argsort(by_frequency).astype("<u4")[slots]]
    )
    return zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_slots(packed: bytes, dictionary_size: int) -> np.ndarray:
    values = np.frombuffer(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<u4",
    )
    return values[:dictionary_size][values[dictionary_size:]]


def _encode_words(
    sorted_batches: Iterable[pa.RecordBatch], ranks: Mapping[bytes, int], id_type: str
) -> Iterator[pa.RecordBatch]:
    cache = {}
    for batch in sorted_batches:
        words = batch["word"].cast(pa.binary()).dictionary_encode()
        cache = {
            word: cache.get(word)
            or array.array(id_type, merge_pairs(word, ranks)).tobytes()
            for word in words.dictionary.to_pylist()
        }
        ids = pa.array(list(cache.values()), pa.binary()).take(words.indices)
        yield pa.record_batch(
            {"home": batch["home"], "slot": batch["slot"], "ids": ids}
        )


def _reassemble_documents(
    block: pa.Table, encoded_words: pa.Table, id_type: str
) -> pa.Table:
    ids_by_slot = (
        encoded_words["ids"]
        .take(pc.sort_indices(encoded_words["slot"]))
        .combine_chunks()
    )
    slots = _unpack_slots(block["slots"][0].as_py(), len(ids_by_slot))
    passthrough = block[PASSTHROUGH_COLUMN][0].values
    doc_offsets = np.r_[0, block["word_counts"][0].values.to_numpy().cumsum()]

    def build_batch(start: int) -> pa.RecordBatch:
        bounds = doc_offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
        offsets, data = get_offsets_and_bytes(
            ids_by_slot.take(slots[bounds[0] : bounds[-1]])
        )
        ids = np.frombuffer(data[: offsets[-1]], id_type)
        id_lists = pa.ListArray.from_arrays(
            offsets[bounds - bounds[0]] // ids.itemsize, pa.array(ids, pa.int32())
        )
        return pa.record_batch(
            {
                PASSTHROUGH_COLUMN: passthrough[start : start + _DOCUMENTS_PER_BATCH],
                "token_ids": id_lists,
            }
        )

    return pa.Table.from_batches(
        map(build_batch, range(0, len(passthrough), _DOCUMENTS_PER_BATCH))
    )


def _concatenate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's runs, which may span batches. Only the last run has the passthrough columns."""
    pending = []
    for batch in batches:
        is_last = batch[PASSTHROUGH_COLUMN].is_valid()
        bounds = np.r_[0, sum(map(len, pending)) + 1 + np.flatnonzero(is_last)]
        pending.append(batch["decoded"])
        if is_last.true_count:
            runs = pa.concat_arrays(pending)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(bounds, runs), pa.scalar(b"", runs.type)
            )
            yield pa.record_batch(
                {
                    PASSTHROUGH_COLUMN: batch[PASSTHROUGH_COLUMN].filter(is_last),
                    "decoded": decoded,
                }
            )
            pending = [runs[bounds[-1] :]]
