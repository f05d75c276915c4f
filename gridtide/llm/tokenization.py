"""Tokenize full texts, producing exactly the same ids as the underlying tokenizer library.

Most words in a corpus are repeats. When a tokenizer is guaranteed not to merge across word
boundaries, each worker keeps an LRU cache of token ids per word and only encodes cache misses.
"""

import hashlib
import itertools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version as library_version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from gridtide.llm.word_arrays import split_bytes, utf8_bytes

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
WORD_CACHE_BYTES = 64 << 20
LIBRARY_CALL_BYTES = 16 << 10

# Steps, in tokenizer JSON format, that process words independently and drop whitespace between them.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# First bytes of special tokens. Whitespace before one is treated as if it were at the end of a text.
SPECIAL_TOKEN_LEAD_BYTES = b"<["

Encode = Callable[[pa.Array], pa.ListArray]
_worker_encoders: dict[str, Encode] = {}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file, broadcast to the executors.

    ``version`` is a digest of the file and the library version, so it changes whenever token ids
    could. ``ignores_spacing`` means the type and amount of whitespace between words has no effect.
    """

    library: str
    version: str
    ignores_spacing: bool
    splits_at_words: bool
    content: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(LIBRARIES)}, unlike {name}."
            )
        library = LIBRARIES[path.suffix]
        content = path.read_bytes()
        version = hashlib.sha256(
            content + library_version(library).encode()
        ).hexdigest()
        drops_spacing, keeps_spacing = (
            _detect_whitespace_handling(json.loads(content))
            if library == "tokenizers"
            else (False, False)
        )
        return cls(
            library,
            version,
            drops_spacing,
            drops_spacing or keeps_spacing,
            spark.sparkContext.broadcast(content),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without added special tokens, truncation or padding.

        Special token strings within a text follow the library's default behavior.
        """
        if self.version not in _worker_encoders:
            _worker_encoders.clear()
            encode = _library_encoder(self.library, self.content.value)
            _worker_encoders[self.version] = (
                CachedWordEncoder(encode) if self.splits_at_words else encode
            )
        return _worker_encoders[self.version](texts)


class CachedWordEncoder:
    """Encodes texts word by word, using an LRU cache of each word's token ids."""

    def __init__(self, encode: Encode, max_bytes: int = WORD_CACHE_BYTES):
        self.encode = encode
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.idle = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        word_offsets = _safe_split_offsets(data, text_offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        ids = self.ids.take(cache_indices).take(words.indices)
        self._forget_idle_words()
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any missing words, then return the cache index of every input word."""
        matches = (
            pc.index_in(self.words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, distinct_words.take(misses)])
        self.ids = pa.concat_arrays(
            [self.ids, self.encode(distinct_words.take(misses))]
        )
        self.idle = np.append(self.idle + 1, np.zeros(len(misses), np.int32))
        self.idle[hits] = 0
        return cache_indices

    def _forget_idle_words(self) -> None:
        cache_bytes = self.words.nbytes + self.ids.nbytes
        if cache_bytes > self.max_bytes:
            n_retained = int(len(self.words) * 0.75 * self.max_bytes / cache_bytes)
            keep_indices = np.sort(np.argsort(self.idle, kind="stable")[:n_retained])
            self.words, self.ids = self.words.take(keep_indices), self.ids.take(
                keep_indices
            )
            self.idle = self.idle[keep_indices]


def with_end_id(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids and return the flattened ids and text offsets."""
    offsets = ids.offsets.to_numpy()
    return np.insert(ids.values.to_numpy(), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokens.

    Splits fall before the last space or line feed preceding a word, since the word's first token
    may include it, and between an ASCII letter and a following comma or period.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    space_offsets = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_split[1:]
    )
    starts_word = np.arange(256) > ord(" ")
    starts_word[[*UNICODE_SPACE_LEAD_BYTES, *SPECIAL_TOKEN_LEAD_BYTES]] = False
    is_split[space_offsets[starts_word[data[space_offsets + 1]]]] = True
    punct_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_lowercase = data[punct_offsets - 1] | 0x20
    is_split[
        punct_offsets[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
    ] = True
    return np.flatnonzero(is_split)


def _detect_whitespace_handling(spec: dict) -> tuple[bool, bool]:
    """Return ``(drops_spacing, keeps_spacing)`` for a tokenizer spec.

    Both are false unless the tokenizer is known to encode each word independently.
    """

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return spec[stage].get(steps_key, [spec[stage]]) if spec.get(stage) else []

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        settings = (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
        return settings == ("ByteLevel", False, use_regex)

    def is_split_sensitive(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        content = token["content"].encode()
        has_delimiter = any(delimiter in content for delimiter in b" \n,.")
        return (
            depends_on_context
            or has_delimiter
            or content[0] not in SPECIAL_TOKEN_LEAD_BYTES
        )

    if spec["model"].get("dropout") or any(
        map(is_split_sensitive, spec["added_tokens"])
    ):
        return False, False
    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [split, to_bytes] if split == WORDWISE_SPLIT and is_byte_level(
            to_bytes, False
        ):
            return all(step in WORDWISE_NORMALIZERS for step in normalizers), False
        case [split]:
            return False, is_byte_level(split, True) and not normalizers
    return False, False


def _library_encoder(library: str, content: bytes) -> Encode:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=content, num_threads=1
        )
        encode_batch = processor.encode
    else:
        # Each task has one core, so extra threads would compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_batch(texts: list[str]) -> list[list[int]]:
            return [
                enc.ids
                for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]

    def encode(texts: pa.Array) -> pa.ListArray:
        batch_indices = utf8_bytes(texts)[1][:-1] // LIBRARY_CALL_BYTES
        batch_offsets = [0, *np.flatnonzero(np.diff(batch_indices)) + 1, len(texts)]
        texts = texts.cast(pa.large_string())
        return pa.concat_arrays(
            pa.array(encode_batch(texts[start:end].to_pylist()), pa.list_(pa.int32()))
            for start, end in itertools.pairwise(batch_offsets)
        )

    return encode
