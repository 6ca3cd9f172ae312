"""Binary shards of token ids, pre-shuffled into training order.

Tokenized documents, each followed by an end token, are concatenated in row order and split into
fixed-length sequences. A keyed permutation, which each task can compute independently, assigns every
sequence a slot (its position in training order). A shard holds ``n`` consecutive slots, so slot ``s`` is
record ``s % n`` of shard ``s // n``. A trainer reads the files sequentially and needs only a slot to resume.
"""

import base64
import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from pathlib import Path
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.filesystem import Location
from ratingflow.llm.batches import (
    RaggedArray,
    run_start_mask,
    make_list_array,
    mix_bits,
    lengths_to_offsets,
    rebatch_by_key,
)
from ratingflow.llm.bpe import SPACED_PATTERN
from ratingflow.llm.chunking import encode_texts
from ratingflow.llm.frames import batch_udf, stored
from ratingflow.scaling.scratch import release
from ratingflow.scaling.sizing import shuffle_partitions, create_small_df

FEISTEL_ROUNDS = 6
MAX_SHARDS_PER_TASK = 16
# tiktoken's pre-tokenizer overflows its stack on about a million consecutive spaces.
MAX_SPLIT_CHARACTERS = 100_000
# Safe as a delimiter because no chunk contains a space after a visible ASCII character.
_SEPARATOR = "< >"
LAYOUT_FILE = "layout.json"
_INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, file string, byte_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, sha256 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. It is written last, so it also serves as the success marker."""

    dtype: str
    end_token: int
    sequence_length: int
    shard_sequences: int
    n_tokens: int
    key: str

    @classmethod
    def read(cls, folder: str) -> Self:
        fs, root = _resolve_file_system(folder)
        with fs.open_input_stream(f"{root}/{LAYOUT_FILE}") as stream:
            return cls(**json.loads(stream.readall()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Size of one stored sequence in bytes."""
        return self.sequence_length * self.token_bytes

    def place_of(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset for a slot."""
        shard_id, record_index = divmod(slot, self.shard_sequences)
        return f"shard-{shard_id:07d}.bin", record_index * self.stride


def permute_indices(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``.

    Uses a Feistel network over the next power of four. Out-of-range results are permuted again until they
    are in range (cycle walking, Black and Rogaway 2002), which takes fewer than four iterations on average.
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(1) << half_bits)
        for round_key in round_keys:
            left, right = right, left ^ mix_bits(mix_bits(right ^ round_key)) >> (
                np.uint64(64) - half_bits
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_training_shards(
    docs: DataFrame,
    ranks_path: str | Path,
    folder: str,
    key: str = "",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    n_waves: int = 4,
) -> DataFrame:
    """Tokenize ``text`` with a ``.tiktoken`` ranks file and write the shards to a new ``folder``.

    Returns the index, which is also saved in the folder. It has one row per ``slot``, with the
    pre-shuffle ``sequence_id``, ``file``, ``byte_offset``, ``n_tokens``, ``doc_ids`` and the record's ``sha256``.

    The end token is the highest rank plus one and also pads the last sequence. All rows are written,
    including duplicates and rows with a null id; ``doc_ids`` lists them in order within each sequence.
    Null or empty text produces only the end token, and an empty input produces no shards.

    The output is deterministic for a given ``key`` and row order, so sort the input first if its order
    may vary. Shards are written in ``n_waves`` passes to limit the amount of shuffle data at any one time.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    end_token = max(ranks.values()) + 1
    dtype = "<u2" if end_token < 1 << 16 else "<u4"

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    encode = partial(
        _encode_partition, spark.sparkContext.broadcast(ranks), end_token, dtype
    )
    encoded = stored(
        texts.mapInArrow(
            encode,
            "part int, offset bigint, n_tokens bigint, doc_id bigint, ids binary",
        )
    )
    # Only one token count per partition is collected and broadcast.
    token_counts = sorted(encoded.groupBy("part").sum("n_tokens").collect())
    offsets = lengths_to_offsets([count for _, count in token_counts]).tolist()
    part_offsets = create_small_df(
        spark,
        zip([part for part, _ in token_counts], offsets),
        "part int, part_start bigint",
    )
    with_offsets = encoded.join(F.broadcast(part_offsets), "part").withColumn(
        "offset", F.expr("part_start + offset")
    )

    layout = ShardLayout(
        dtype, end_token, sequence_length, shard_sequences, offsets[-1], key
    )
    wave_size = max(1, -(-layout.n_shards // n_waves))
    waves = [
        range(layout.n_shards)[start : start + wave_size]
        for start in range(0, layout.n_shards, wave_size)
    ]
    index_dfs = [
        stored(_write_wave(with_offsets, layout, shards, target.uri()))
        for shards in waves
    ]
    release(encoded)
    reduce(
        DataFrame.union, index_dfs, create_small_df(spark, [], _INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    release(*index_dfs)
    Location(spark, f"{folder}/{LAYOUT_FILE}").create_text(json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(
    folder: str, start_slot: int = 0, reader: int = 0, n_readers: int = 1
) -> Iterator[np.ndarray]:
    """Yield sequences from a completed folder in training order, starting at ``start_slot``.

    Slots are assigned to readers round-robin, so a run can resume with a different number of readers.
    No Spark session is required.
    """
    if start_slot < 0 or not 0 <= reader < n_readers:
        raise ValueError(
            "start_slot must not be negative, and reader must lie between 0 and n_readers - 1"
        )
    layout, (fs, root) = ShardLayout.read(folder), _resolve_file_system(folder)
    locations = map(
        layout.place_of, range(start_slot + reader, layout.n_sequences, n_readers)
    )
    for file_name, shard_locations in groupby(
        locations, key=lambda location: location[0]
    ):
        with fs.open_input_file(f"{root}/{file_name}") as shard:
            for _, offset in shard_locations:
                yield np.frombuffer(
                    shard.read_at(layout.stride, offset),
                    layout.dtype,
                    layout.sequence_length,
                )


def to_arrow_uri(folder: str) -> str:
    """Convert a path to an Arrow-compatible URI. Arrow supports neither relative paths nor Hadoop's S3 schemes."""
    if regex.match(r"[A-Za-z][\w+.-]*:/", folder):
        return regex.sub(r"^s3[an]:", "s3:", folder)
    return Path(folder).absolute().as_uri()


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(folder))


def _write_wave(
    encoded: DataFrame, layout: ShardLayout, shards: range, uri: str
) -> DataFrame:
    """Split documents at sequence boundaries and write the fragments that belong to ``shards``.

    Each partition covers a few whole shards. The slot ranges are known, so range partitioning needs no sampling.
    """
    length = layout.sequence_length
    width = layout.token_bytes
    shards_per_task = min(
        MAX_SHARDS_PER_TASK, -(-len(shards) // shuffle_partitions(encoded))
    )

    def assign_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                permute_indices(seq_ids.to_numpy(), layout.n_sequences, layout.key)
            )
            for seq_ids in batches
        )

    sequence_ids = F.expr(
        f"explode(sequence(offset div {length}, (offset + n_tokens - 1) div {length}))"
    )
    shard_expr = f"(slot div {layout.shard_sequences} - {shards.start})"
    return (
        encoded.withColumn("sequence_id", sequence_ids)
        .withColumn("start", F.greatest("offset", F.col("sequence_id") * length))
        .withColumn("position", F.col("start") % length)
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, 1 + {width} * (start - offset), {width} * ({length} - position))"
            ),
        )
        .select(
            batch_udf(assign_slots, "bigint")("sequence_id").alias("slot"),
            "sequence_id",
            "position",
            "doc_id",
            "ids",
        )
        .filter(F.expr(shard_expr).between(0, len(shards) - 1))
        .repartitionById(
            -(-len(shards) // shards_per_task),
            F.expr(f"int({shard_expr} div {shards_per_task})"),
        )
        .sortWithinPartitions("slot", "position")
        .mapInArrow(partial(_write_shards, layout, uri), _INDEX_SCHEMA)
    )


def _encode_partition(
    ranks: Broadcast, end_token: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append the end token and record its token ``offset`` within the partition."""
    base_offset = 0
    for batch in batches:
        for id_lists in encode_texts(
            [batch["text"]], partial(_encode_chunks, ranks.value, end_token)
        ):
            sub_batch = batch[: len(id_lists)]
            batch = batch[len(id_lists) :]
            ids = RaggedArray.of_lists(id_lists)
            values = np.insert(ids.values, ids.offsets[1:], end_token).astype(dtype)
            offsets = ids.offsets + np.arange(len(ids) + 1)
            yield pa.record_batch(
                {
                    "part": np.full(
                        len(sub_batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "doc_id": sub_batch["doc_id"],
                    "ids": RaggedArray(values, offsets).to_binary(),
                }
            )
            base_offset += len(values)


def _encode_chunks(
    ranks: dict[bytes, int], free_id: int, chunks: Iterator[str]
) -> RaggedArray:
    """Tokenize chunks in bulk, which is twice as fast as one call per chunk."""
    regex_encoder, no_split_encoder = (
        tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: free_id},
        )
        for pattern in (SPACED_PATTERN, "(?s).+")
    )
    id_arrays = [np.zeros(0, np.int32)]
    for is_long, group in groupby(
        chunks, key=lambda chunk: len(chunk) > MAX_SPLIT_CHARACTERS
    ):
        if is_long:
            pieces = (
                word
                for chunk in group
                for word in [*regex.findall(SPACED_PATTERN, chunk), _SEPARATOR]
            )
            id_arrays.extend(
                no_split_encoder.encode_to_numpy(piece, allowed_special="all")
                for piece in pieces
            )
        else:
            id_arrays.append(
                regex_encoder.encode_to_numpy(
                    _SEPARATOR.join([*group, ""]), allowed_special="all"
                )
            )
    ids = np.concatenate(id_arrays).astype(np.int32)
    chunk_ends = np.flatnonzero(ids == free_id)
    return RaggedArray(
        np.delete(ids, chunk_ends),
        np.append(0, chunk_ends - np.arange(len(chunk_ends))),
    )


def _write_shards(
    layout: ShardLayout, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted fragments so each batch holds complete sequences from one shard, then write each shard."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "slot"):
            shard_starts = np.flatnonzero(
                run_start_mask(batch["slot"].to_numpy() // layout.shard_sequences)
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([*shard_starts.tolist(), len(batch)])
            )

    for file_name, group in groupby(
        split_by_shard(), key=lambda batch: layout.place_of(batch["slot"][0].as_py())[0]
    ):
        yield from _write_shard(layout, uri, file_name, group)


def _write_shard(
    layout: ShardLayout, uri: str, file_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its index rows. Writing to a temp file and renaming makes task retries idempotent."""
    (fs, root), temp_name = _resolve_file_system(uri), f".draft-{uuid4().hex}"
    padding = np.full(layout.sequence_length, layout.end_token, layout.dtype).tobytes()
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{temp_name}") as shard:
        for batch in batches:
            data, starts = RaggedArray.of_texts(batch["ids"]), np.flatnonzero(
                run_start_mask(batch["slot"].to_numpy())
            )
            records = [
                ids.tobytes() + padding[len(ids) :]
                for ids in np.split(data.values, data.offsets[starts[1:]])
            ]
            shard.writelines(records)
            bounds = np.append(starts, len(batch))
            _, byte_offset = layout.place_of(batch["slot"][0].as_py())
            yield pa.record_batch(
                {
                    "slot": batch["slot"].take(starts),
                    "sequence_id": batch["sequence_id"].take(starts),
                    "file": pa.repeat(file_name, len(records)),
                    "byte_offset": byte_offset
                    + layout.stride * np.arange(len(records)),
                    "n_tokens": np.diff(data.offsets[bounds]) // layout.token_bytes,
                    "doc_ids": make_list_array(bounds, batch["doc_id"]),
                    "sha256": [
                        hashlib.sha256(record).hexdigest() for record in records
                    ],
                }
            )
    fs.move(f"{root}/{temp_name}", f"{root}/{file_name}")
