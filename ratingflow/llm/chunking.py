"""Text encoding with chunk deduplication, so frequent words are encoded once per batch.

A chunk is a word plus its leading whitespace. Standard split patterns never put the end of a word and the
following space in one token, so a text's token IDs are the concatenation of its chunks' token IDs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from ratingflow.llm.batches import ASCII_SPACES, RaggedArray, make_list_array
from ratingflow.llm.frames import slice_text_batch

ChunkEncoder = Callable[[Iterator[str]], RaggedArray]

MAX_GROUP_BYTES = 32 << 20
CHUNKS_PER_STEP = 1 << 12
_LAST_BYTES_OF_SPACES = {
    chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()
}
_CHUNK_START_TABLE = bytes(byte in ASCII_SPACES for byte in range(256))
_CHUNK_END_TABLE = bytes(byte not in _LAST_BYTES_OF_SPACES for byte in range(256))


def encode_texts(
    batches: Iterable[pa.Array], encode_chunks: ChunkEncoder
) -> Iterator[pa.ListArray]:
    """Yield the token IDs of each text, using ``encode_chunks`` to encode the distinct chunks.

    Null texts produce empty lists, and invalid UTF-8 is decoded as replacement characters.
    """
    for batch in batches:
        for row_slice in slice_text_batch(batch, MAX_GROUP_BYTES):
            yield from _encode_batch_group(batch[row_slice], encode_chunks)


def _encode_batch_group(
    texts: pa.Array, encode_chunks: ChunkEncoder
) -> Iterator[pa.ListArray]:
    chunks, offsets_by_slice = zip(
        *(
            _split_into_chunks(RaggedArray.of_texts(texts[row_slice]))
            for row_slice in slice_text_batch(texts)
        ),
        strict=True
    )
    chunks = pa.concat_arrays(chunks).dictionary_encode()
    token_ids = encode_chunks(_decode_chunks(chunks.dictionary))
    chunk_indices = chunks.indices.to_numpy()
    lengths = token_ids.lengths
    for chunk_offsets in offsets_by_slice:
        slice_indices, chunk_indices = np.split(chunk_indices, chunk_offsets[-1:])
        encoded = token_ids.excerpts(
            token_ids.offsets[slice_indices], lengths[slice_indices]
        )
        yield make_list_array(encoded.offsets[chunk_offsets], encoded.values)


def _split_into_chunks(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and each text's offset into it."""
    data = texts.values.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    can_start, can_end = (
        np.frombuffer(data.translate(table), bool)
        for table in (_CHUNK_START_TABLE, _CHUNK_END_TABLE)
    )
    is_boundary[1:-1] = can_end[:-1] & can_start[1:]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


def _decode_chunks(chunks: pa.Array) -> Iterator[str]:
    for start in range(0, len(chunks), CHUNKS_PER_STEP):
        for chunk in chunks[start : start + CHUNKS_PER_STEP].to_numpy(
            zero_copy_only=False
        ):
            yield chunk.decode(errors="replace")
