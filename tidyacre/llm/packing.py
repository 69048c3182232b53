"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. The resulting pieces are randomly
assigned to groups of bounded size and each group is packed independently, so the number of groups
scales with the corpus while the work per task stays constant. Texts are tokenized once and their
token ids are shuffled once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, substring, xxhash64
from tokenizers import Tokenizer

from tidyacre.functions.columns import as_column
from tidyacre.llm.tokens import Encoder
from tidyacre.llm.words import text_blocks, sanitise_text

ID_TYPE = np.dtype("<u4")
SEQUENCES_PER_GROUP = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    pieces_per_group: int = 8192,
    max_tasks: int = 100_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `length`, `ids` and `pieces`.

    Each document is tokenized and terminated with `end_id`; null text is treated as empty. `ids`
    holds little-endian uint32 values: `length` tokens, padded to `capacity` with `pad_id` unless
    `length` is a power of two. `pieces` lists the sequence's contiguous pieces in order: `doc_id`,
    `start` in the document, `length`, `doc_tokens` and `offset` in the sequence.

    All rows are packed, including those with null or duplicate ids, and other columns are ignored.
    With unique ids, the result is independent of partitioning. Empty input gives an empty result.
    `tokenizer_file` is only read on the driver.

    With more than `max_tasks` groups, each task packs several in turn. The output is unchanged.
    """
    if min(capacity, pieces_per_group, max_tasks) < 1:
        raise ValueError("capacity, pieces_per_group and max_tasks must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    shuffle_dtype = np.min_scalar_type(max_token_id)

    texts = docs.select(
        as_column(id_col).alias("doc_id"), sanitise_text(text_col).alias("text")
    )
    num_rows, num_distinct_ids, total_bytes = texts.selectExpr(
        "count(*)", "count(DISTINCT doc_id)", "zeroifnull(sum(octet_length(text)))"
    ).first()
    # Each token covers at least one byte, which gives an upper bound on the number of pieces.
    num_groups = (num_rows + total_bytes // capacity) // pieces_per_group + 1

    tokenize_partition = partial(
        _tokenize_and_split,
        tokenizer=docs.sparkSession.sparkContext.broadcast({"definition": definition}),
        end_id=end_id,
        capacity=capacity,
        id_type=shuffle_dtype,
        ids_repeat=num_distinct_ids < num_rows,
    )
    piece_schema = (
        f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long"
    )
    piece_hash = xxhash64(lit(seed), "doc_id", "start", "copy", "ids")
    pieces = texts.mapInArrow(
        tokenize_partition, f"{piece_schema}, copy long, ids binary"
    ).withColumn("draw", piece_hash)

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        return _pack_group(group, key[0].as_py(), capacity, pad_id, shuffle_dtype)

    # Assign groups to partitions round-robin; hash partitioning would skew the load across tasks.
    assigned = pieces.withColumn("group", pmod("draw", lit(num_groups)).cast("int"))
    grouped = assigned.repartitionById(min(num_groups, max_tasks), "group").groupBy(
        "group"
    )
    pieces_type = f"array<struct<{piece_schema}, offset long>>"
    return grouped.applyInArrow(
        pack, f"sequence_id long, length long, ids binary, pieces {pieces_type}"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and own `ids`."""
    start_byte = col("offset") * ID_TYPE.itemsize + 1
    num_bytes = col("length") * ID_TYPE.itemsize
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces.withColumn("ids", substring("ids", start_byte, num_bytes))


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are placed in input order.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so one root-to-leaf traversal finds the first bin that fits an item.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    id_type: np.dtype,
    ids_repeat: bool,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"], id_type)
    occurrences = Counter()
    for block in text_blocks(batches):
        token_ids, token_counts = tokenizer.value["encoder"].encode(block["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
        doc_lengths = token_counts + 1
        row_idx = np.repeat(np.arange(len(block)), -(-doc_lengths // capacity))
        starts = (
            np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        ) * capacity
        lengths = np.minimum(doc_lengths[row_idx] - starts, capacity)
        piece_bytes = [
            piece.tobytes() for piece in np.split(token_ids, np.cumsum(lengths)[:-1])
        ]
        doc_ids = block["doc_id"].take(row_idx)
        salts = np.zeros_like(row_idx)
        if ids_repeat:
            piece_keys = zip(
                doc_ids.to_pylist(),
                starts,
                doc_lengths[row_idx],
                map(zlib.crc32, piece_bytes),
            )
            salts = _number_duplicates(piece_keys, occurrences)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[row_idx],
                "copy": salts,
                "ids": piece_bytes,
            }
        )


def _number_duplicates(piece_keys: Iterator[tuple], occurrences: Counter) -> list[int]:
    """Assign distinct salts to identical pieces so duplicate rows do not skew a single group.

    Each salt combines the partition id with the piece's occurrence count in that partition. A
    retried task produces the same salts regardless of row order.
    """
    salts = []
    partition_id = TaskContext.get().partitionId()
    for key in piece_keys:
        occurrences[key] += 1
        salts.append(partition_id * 2**32 + occurrences[key])
    return salts


def _pack_group(
    group: pa.Table, group_id: int, capacity: int, pad_id: int, id_type: np.dtype
) -> pa.Table:
    group = group.sort_by("draw")
    lengths = group["length"].to_numpy()
    bins, offsets = first_fit_decreasing(lengths, capacity)

    sequence_lengths = np.bincount(bins, lengths).astype(np.int64)
    token_ids = np.full((len(sequence_lengths), capacity), pad_id, ID_TYPE)
    for piece, row, offset, length in zip(group["ids"], bins, offsets, lengths):
        token_ids[row, offset : offset + length] = np.frombuffer(
            piece.as_buffer(), id_type
        )
    padded_lengths = np.where(
        sequence_lengths & (sequence_lengths - 1), capacity, sequence_lengths
    )

    pieces = group.select(["doc_id", "start", "length", "doc_tokens"])
    pieces = pieces.append_column("offset", pa.array(offsets)).take(
        np.lexsort((offsets, bins))
    )
    list_offsets = pa.array(np.append(0, np.cumsum(np.bincount(bins))), pa.int32())
    return pa.table(
        {
            "sequence_id": group_id * SEQUENCES_PER_GROUP
            + np.arange(len(sequence_lengths)),
            "length": sequence_lengths,
            "ids": [
                row[:size].tobytes() for row, size in zip(token_ids, padded_lengths)
            ],
            "pieces": pa.ListArray.from_arrays(
                list_offsets, pieces.to_struct_array().combine_chunks()
            ),
        }
    )
