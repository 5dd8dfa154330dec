"""Byte-level BPE encoding and decoding. Encoding uses a depth-first traversal of a word trie.

The encoding of a prefix is the encoding of a shorter prefix plus one *last token*: the only token
that ends there and that BPE would not merge with its predecessor (van Antwerpen and Neubeck, "So
many tokens, so little time", 2024). The distinct words of a batch are inserted into a trie, and the
traversal tracks the last token at each node, so a shared prefix is encoded only once.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from cleanmart.llm.texts import (
    binary_array,
    byte_lengths,
    flat_bytes,
    slice_bounds,
    true_runs,
    with_struct_fields,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Approximate number of input bytes encoded with a single trie.
TRIE_BYTES = 1 << 22

# Maximum size of each per-task LRU cache (suffix token lookups and token pair compatibility).
MAX_CACHE_ENTRIES = 1 << 18

# Byte-level pre-tokenization regex. L, N and S are the letter, number and whitespace classes.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# A chain of trie nodes: the depth at which it diverges from the previous branch, and its bytes.
Branch = tuple[int, bytes]

# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_SPACES = [chr(point).encode() for point in range(0x3001) if chr(point).isspace()]
_MAY_END_SPACE = np.isin(range(256), [space[-1] for space in _SPACES])


class Vocabulary(NamedTuple):
    """A BPE vocabulary. Tokens are ordered by rank: the 256 bytes first, then one per merge."""

    spellings: list[bytes]
    ids: list[int]
    merges: list[tuple[int, int]]
    added_tokens: dict[str, int]
    word_pattern: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, by default `DEFAULT_FILE` in `TOKENIZER_DIR`.

        The file only needs to exist on the machine that submits the job.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        model = config["model"]
        ranks = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        token_bytes = [bytes([byte]) for byte in range(256)]
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"Each merge must make a new token of older ones: {merge}"
                )
            ranks[left + right] = len(token_bytes)
            merges.append((ranks[left], ranks[right]))
            token_bytes.append(token_bytes[ranks[left]] + token_bytes[ranks[right]])
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = [model["vocab"][token] for token in ranks]
        return cls(token_bytes, ids, merges, added_tokens, _word_pattern())


def build_trie(words: Iterable[bytes]) -> Iterator[Branch]:
    """Build a trie from sorted, distinct words and yield its branches in depth-first order.

    Each word adds one branch, starting at the end of its common prefix with the previous word.
    """
    previous = b""
    for word in words:
        min_len = min(len(previous), len(word))
        diff_bits = int.from_bytes(previous[:min_len]) ^ int.from_bytes(word[:min_len])
        depth = min_len - (diff_bits.bit_length() + 7) // 8
        yield depth, word[depth:]
        previous = word


class TrieEncoder:
    """Trie-based BPE encoder for the Arrow batches of a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._parts = [None] * 256 + vocabulary.merges
        self._merged = {pair: rank for rank, pair in enumerate(vocabulary.merges, 256)}
        self._packed_ids = [_pack_token_id(token_id) for token_id in vocabulary.ids]
        self._sizes = [len(token) for token in vocabulary.spellings]
        self._added = {
            text.encode(): _pack_token_id(n)
            for text, n in vocabulary.added_tokens.items()
        }
        self._find_words = re.compile(vocabulary.word_pattern).findall
        longest_first = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # A token is unreachable (never a last token) if BPE encodes its bytes as other tokens.
        reachable = [True] * 256
        for rank, (left, right) in enumerate(vocabulary.merges, 256):
            parts_reachable = reachable[left] and reachable[right]
            reachable.append(parts_reachable and self._stay_apart(left, right, rank))
        self._rank = {
            token: n for n, token in enumerate(vocabulary.spellings) if reachable[n]
        }
        self._beginnings = {
            token[:end] for token in self._rank for end in range(1, len(token) + 1)
        }

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token IDs of each text in input order, one output batch per trie."""
        # Keep the caches local: on `self`, a reference cycle would keep them alive after the task.
        walk = partial(
            self._walk,
            *map(lru_cache(MAX_CACHE_ENTRIES), [self._endings, self._stay_apart]),
        )
        for texts in batches:
            for start, end in slice_bounds(byte_lengths(texts) + 1, TRIE_BYTES):
                yield self._encode_together(texts[start:end], walk)
                pa.default_memory_pool().release_unused()

    def _walk(
        self, advance: Callable, is_compatible: Callable, trie: Iterable[Branch]
    ) -> Iterator[bytes]:
        """Traverse the trie and yield the packed token IDs of the word that ends each branch."""
        packed_ids, sizes = self._packed_ids, self._sizes

        # State of each node on the current path, indexed by depth: last token and matched suffix.
        last_tokens, suffixes = [None], [b""]
        for depth, label in trie:
            del last_tokens[depth + 1 :], suffixes[depth + 1 :]
            for byte in label:
                suffix, candidates = advance(suffixes[depth], byte)
                depth += 1
                for token, size in candidates:
                    if size == depth or is_compatible(last_tokens[depth - size], token):
                        break
                last_tokens.append(token)
                suffixes.append(suffix)
            reversed_ids = []
            while depth:
                reversed_ids.append(packed_ids[last_tokens[depth]])
                depth -= sizes[last_tokens[depth]]
            yield b"".join(reversed_ids[::-1])

    def _encode_together(self, texts: pa.Array, walk: Callable) -> pa.Array:
        data, offsets = flat_bytes(texts.fill_null(""))
        bounds = _phrase_boundaries(data, offsets)
        phrases = binary_array(data, bounds).dictionary_encode()
        word_lists = self._split(phrases.dictionary.cast(pa.large_string()))
        words = word_lists.values.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = words.dictionary.take(order).to_pylist()
        encodings = map(self._added.get, sorted_words, walk(build_trie(sorted_words)))
        per_word = pa.array(encodings, pa.large_binary()).take(order.argsort())
        per_phrase = _concat_by_offsets(
            per_word.take(words.indices), word_lists.offsets.to_numpy()
        )
        per_text = _concat_by_offsets(
            per_phrase.take(phrases.indices), np.searchsorted(bounds, offsets)
        )
        ids, id_offsets = flat_bytes(per_text)
        return pa.ListArray.from_arrays(
            pa.array(id_offsets // 4, pa.int32()), ids.view("<i4")
        )

    def _split(self, phrases: pa.Array) -> pa.ListArray:
        """Split each phrase into words, in chunks to limit the number of live Python objects."""
        chunks = (
            phrases[i : i + 1000].to_pylist() for i in range(0, len(phrases) + 1, 1000)
        )
        arrays = (
            pa.array(map(self._words, chunk), pa.list_(pa.binary())) for chunk in chunks
        )
        return pa.concat_arrays(list(arrays))

    def _words(self, phrase: str) -> list[str]:
        if not self._added_pattern.search(phrase):
            return self._find_words(phrase)
        segments = enumerate(self._added_pattern.split(phrase))
        word_lists = (
            [segment] if i % 2 else self._find_words(segment) for i, segment in segments
        )
        return [word for words in word_lists for word in words]

    def _endings(self, suffix: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Append `byte`; return the longest suffix that prefixes a token, and tokens ending it."""
        suffix += bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        candidates = (suffix[start:] for start in range(len(suffix)))
        return suffix, [
            (self._rank[text], len(text)) for text in candidates if text in self._rank
        ]

    def _stay_apart(self, left: int, right: int, limit: int = 1 << 32) -> bool:
        """Return whether BPE produces two adjacent tokens without merging across their boundary.

        Repeatedly undoes the later merge and checks whether the pair exposed at the boundary would
        have been merged first.
        """
        while self._merged.get((left, right), limit) >= limit:
            if max(left, right) < 256:
                return True
            if left > right:
                limit, left = left, self._parts[left][1]
            else:
                limit, right = right + 1, self._parts[right][0]
        return False


class Decoder:
    """BPE decoder for the Arrow batches of a single task."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = dict(zip(vocabulary.ids, vocabulary.spellings))
        tokens |= {
            token_id: text.encode()
            for text, token_id in vocabulary.added_tokens.items()
        }
        self._unknown = max(tokens) + 1
        lookup_table = [
            tokens.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._spellings = pa.array(lookup_table, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
        bounds = slice_bounds(sizes + 1, 1 << 18)
        return pa.concat_arrays(
            [self._decode(id_lists[a:b], sizes[a:b]) for a, b in bounds]
        )

    def _decode(self, id_lists: pa.Array, sizes: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        indices = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        joined = _concat_by_offsets(
            self._spellings.take(indices), np.append(0, sizes.cumsum())
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, which is empty for null or empty text.

    No special tokens are inserted, but any that appear literally in the text map to their IDs. Rows
    are encoded independently, without deduplication or a shuffle.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from TrieEncoder(vocabulary).encode(batches)

    return docs.withColumn("token_ids", encode_udf(F.col("text").cast("string")))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is empty for a null or empty array.

    Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(vocabulary).decode, batches)

    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode `text` in a single pass, adding `packed_ids` and `decoded` columns.

    The IDs are packed as little-endian unsigned 32-bit integers, the format training jobs read.
    """

    @F.arrow_udf("packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TrieEncoder(vocabulary)
        decoder = Decoder(vocabulary)
        for ids in encoder.encode(batches):
            packed = binary_array(
                ids.values.to_numpy().view(np.uint8), 4 * ids.offsets.to_numpy()
            )
            columns = packed.cast(pa.binary()), decoder.decode(ids)
            yield pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    return with_struct_fields(docs, round_trip_udf(F.col("text").cast("string")))


def _phrase_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that never split a word: text boundaries and spaces after non-whitespace.

    The pre-tokenization regex then only has to run on the distinct phrases between them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == 0x20)
    is_boundary[spaces[~_MAY_END_SPACE[data[spaces - 1]]]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, value_offsets = flat_bytes(values)
    return binary_array(data, value_offsets[offsets])


def _bytes_to_unicode() -> list[str]:
    """Map bytes to tokenizer file characters: visible Latin-1 as is, the rest to U+0100 and up."""
    fallback_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_points)) for byte in range(256)
    ]


def _word_pattern() -> str:
    """Format `WORD_PATTERN` with the Unicode tables of `tokenizers`, which differ from Python's."""
    code_points = np.r_[0:0xD800, 0xE000:0x40000].astype("<u4")
    alphabet = code_points.tobytes().decode("utf-32-le")

    def expand(char_class: str) -> str:
        members = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            alphabet
        )
        is_member = np.bincount(np.frombuffer(members.encode("utf-32-le"), "<u4")) > 0
        runs = zip(*true_runs(is_member))
        return "".join(rf"\U{start:08x}-\U{end - 1:08x}" for start, end in runs)

    return WORD_PATTERN.format(L=expand(r"\p{L}"), N=expand(r"\p{N}"), S=expand(r"\s"))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
