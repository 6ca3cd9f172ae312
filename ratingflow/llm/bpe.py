"""BPE encoding and decoding of text columns, for byte-level vocabularies in ``tokenizer.json`` files.

No shuffle is needed. Each task deduplicates the words in a batch and encodes them with ``bpe_trie``.
"""

import json
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ratingflow.llm.batches import (
    RaggedArray,
    make_list_array,
    lengths_to_offsets,
    slice_by_budget,
    make_struct_array,
)
from ratingflow.llm.bpe_trie import TrieEncoder, build_merge_tables
from ratingflow.llm.chunking import encode_texts
from ratingflow.llm.frames import batch_udf

IDS_PER_STEP = 1 << 18
# Byte-level pre-tokenization patterns: the first attaches a space to the next word, the second drops whitespace.
SPACED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACED_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_SPACELESS_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": SPACELESS_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# In the byte-level alphabet, visible Latin-1 bytes map to themselves; the rest map to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# Code points below U+0300 are stable across Unicode versions and non-combining, except for one letter's lowercase form.
_FAST_PATH_CHARACTERS = "".join(
    character for character in map(chr, range(0x300)) if len(character.lower()) == 1
)


class BpeTokenizer:
    """BPE tokenizer that broadcasts its vocabulary and merges once; their size is independent of the data.

    Supports two configurations: plain byte-level BPE, and BPE with an end-of-word suffix that lowercases
    text and drops whitespace. Any other configuration raises a ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = settings["model"]
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        is_spaceless = _get_validated_steps(settings) == _SPACELESS_STEPS
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pre_tokenizer_json = json.dumps(
            {
                **settings,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )
        tables = spark.sparkContext.broadcast(
            build_merge_tables(model["vocab"], merges, model["end_of_word_suffix"])
        )
        self._encode = partial(
            _encode, tables, (is_spaceless, added_tokens, pre_tokenizer_json)
        )

        joins_bytes = settings["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in {**model["vocab"], **added_tokens}.items()
        }
        to_bytes = _token_to_bytes if joins_bytes else str.encode
        token_bytes = [
            to_bytes(id_to_token[token_id]) if token_id in id_to_token else None
            for token_id in range(max(id_to_token) + 1)
        ]
        self._decode = partial(
            _decode,
            spark.sparkContext.broadcast(pa.array(token_bytes, pa.binary())),
            joins_bytes,
        )

    def encode(self, text: Column) -> Column:
        """Encode text to token IDs without truncation. Null or empty text returns an empty array.

        No special tokens are added, but any that appear literally in the text map to their IDs.
        """
        return batch_udf(self._encode, "array<int>")(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token IDs to text, including special tokens. Null and unknown IDs are skipped.

        A null array returns an empty string. If no decoder is configured, tokens are joined with spaces.
        """
        return batch_udf(self._decode, "string")(ids)

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` text, using one Python worker instead of two.

        If ``packed``, the IDs are serialized as little-endian unsigned 32-bit integers.
        """
        encode, decode = self._encode, self._decode

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in encode(batches):
                ids = RaggedArray.of_lists(id_lists)
                token_ids = (
                    RaggedArray(ids.values.astype("<u4"), ids.offsets).to_binary()
                    if packed
                    else id_lists
                )
                yield make_struct_array(
                    token_ids=token_ids, decoded=pa.concat_arrays(decode([id_lists]))
                )

        result_type = (
            f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
        )
        return batch_udf(encode_and_decode, result_type)(text.cast("binary"))


class PreTokenizer:
    """Splits a text chunk into words in the byte-level alphabet and special token IDs."""

    def __init__(self, is_spaceless: bool, added_tokens: dict[str, int], settings: str):
        hf_tokenizer = Tokenizer.from_str(settings)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._lowers = is_spaceless
        self.added = added_tokens
        self._find_words = _compile_fast_path_pattern(
            SPACELESS_PATTERN if is_spaceless else SPACED_PATTERN
        ).findall
        added_token_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_added = re.compile(f"({added_token_pattern})").split
        fast_path_chars = sorted(
            set(_FAST_PATH_CHARACTERS) - {token[0] for token in added_tokens}
        )
        self._is_plain = re.compile(
            f"[{re.escape(''.join(fast_path_chars))}]*"
        ).fullmatch

    def split(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk. The regex fast path matches ``tokenizers`` output and is several times faster."""
        if self._is_plain(chunk):
            words = self._find_words(chunk.lower() if self._lowers else chunk)
            return [
                charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)[0]
                for word in words
            ]
        pre_tokens = []
        for segment in filter(None, self._split_at_added(chunk)):
            if segment in self.added:
                pre_tokens.append(self.added[segment])
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                pre_tokens.extend(
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return pre_tokens


def _compile_fast_path_pattern(pattern: str) -> re.Pattern:
    """Compile a split pattern for the faster ``re`` engine, expanding each class to its fast-path characters."""

    def expand_char_class(match: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(match[0], _FAST_PATH_CHARACTERS + _FAST_PATH_CHARACTERS.lower())))}]"

    return re.compile(re.sub(r"\[.*?\]|\\p\{.\}|\\[sS]", expand_char_class, pattern))


def _get_validated_steps(settings: dict) -> list[dict]:
    """Return the normalizer and pre-tokenizer steps, raising ``ValueError`` for unsupported settings."""
    steps = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for stage, steps_key in (
            (settings["normalizer"], "normalizers"),
            (settings["pre_tokenizer"], "pretokenizers"),
        )
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    unsupported_options = [
        settings["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in settings["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and settings["normalizer"]
        for token in settings["added_tokens"]
    ]
    component_types = settings["model"].get("type"), (settings["decoder"] or {}).get(
        "type", "ByteLevel"
    )
    if (
        steps not in (_SPACED_STEPS, _SPACELESS_STEPS)
        or any(unsupported_options)
        or component_types != ("BPE", "ByteLevel")
    ):
        raise ValueError(
            "Only plain byte-level BPE, and lower-case BPE with word ends, can be read"
        )
    return steps


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_BYTE_ALPHABET.index, token))
        if all(symbol in _BYTE_ALPHABET for symbol in token)
        else token.encode()
    )


def _encode(
    tables: Broadcast, splitting: tuple, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = TrieEncoder(**tables.value)
    pre_tokenizer = PreTokenizer(*splitting)
    special_encodings = {
        token_id: (token_id,) for token_id in pre_tokenizer.added.values()
    }

    def encode_chunks(chunks: Iterator[str]) -> RaggedArray:
        words = {}
        split_chunks = [
            tuple([words.setdefault(word, word) for word in pre_tokenizer.split(chunk)])
            for chunk in chunks
        ]
        words = encoder.encode(word for word in words if word not in special_encodings)
        words.update(special_encodings)
        return RaggedArray.of_integers(
            (
                words[pre_tokens[0]]
                if len(pre_tokens) == 1
                else [
                    token_id
                    for pre_token in pre_tokens
                    for token_id in words[pre_token]
                ]
            )
            for pre_tokens in split_chunks
        )

    return encode_texts(batches, encode_chunks)


def _split_id_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for row_slice in slice_by_budget(
            lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy()),
            IDS_PER_STEP,
        ):
            yield batch[row_slice]


def _decode(
    spellings: Broadcast, joins_bytes: bool, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for id_lists in _split_id_batches(batches):
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = spellings.value.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(spellings.value)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        texts = pc.binary_join(
            make_list_array(offsets, tokens), b"" if joins_bytes else b" "
        )
        if joins_bytes:
            yield pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
        else:
            yield texts.view(pa.string())
