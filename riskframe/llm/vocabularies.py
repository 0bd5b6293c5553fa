"""A common interface for pretrained tokenizers. None is trained here or adds special tokens."""

import json
import os
import re
import struct
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import regex
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from riskframe.llm.arrays import run_start_mask
from riskframe.llm.corpus import WHITESPACE

ID_TYPE = np.dtype("<u4")

# Pretrained tokenizer files are typically only a few megabytes.
MAX_TOKENIZER_BYTES = 64 << 20

# Each worker caches token ids for up to this many short words, using about 150 MB.
_WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_BYTES = 48

# Latin letters, digits and punctuation that are already normalized and cannot start a special token.
_PLAIN_WORD = re.compile("[!-;=-~\u00a1-\u012f\u0131-\u017f]+")

# Byte-level models map each byte to a visible character; non-printable bytes start at code point 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}

# Long texts are split into words in chunks of about one megabyte.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. Each worker loads it once and reuses it across tasks."""
    file = Path(path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    tokenizer_classes = {".model": SentencePieceTokenizer, ".json": JsonTokenizer}
    if file.suffix not in tokenizer_classes:
        raise ValueError(
            f"{path} is neither a sentencepiece .model nor a tokenizers .json file"
        )
    return spark.sparkContext.broadcast(
        tokenizer_classes[file.suffix](file.read_bytes())
    )


class SentencePieceTokenizer:
    """Wrapper around a SentencePiece model."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text``."""
        return np.array(self._model.encode(text), ID_TYPE)

    def offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start offsets, end offsets and a mask of safe splice points.

        The first character is unsafe because the model prepends a space to it. When an unknown
        character falls back to byte tokens, only the last one has a non-empty span.
        """
        spans = self._model.encode_as_offset_mapping(text)["offsets"]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        return starts, ends, (starts > 0) & (ends > starts)


class JsonTokenizer:
    """Wrapper around a Hugging Face ``tokenizers`` model."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_buffer(self._definition)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _word_ids(self) -> "_WordIds | None":
        """Per-word cache, or None unless the model drops whitespace and encodes words independently."""
        cache = _WordIds(
            self._model, _extract_split_pattern(json.loads(self._definition))
        )
        probe_words = ("One", "é", "7", ",", "'s")
        for left, sep, right in product(
            probe_words, [*WHITESPACE, " \n "], probe_words
        ):
            per_word_ids = cache[left.encode()] + cache[right.encode()]
            if cache.encode(sep + left + sep + right + sep) != per_word_ids:
                return None
        return cache

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text``."""
        if self._word_ids is None:
            return np.array(
                self._model.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
        get_ids = self._word_ids.__getitem__
        word_chunks = (
            match[0].split() for match in _CHUNK_PATTERN.finditer(text.encode())
        )
        return np.frombuffer(
            b"".join(b"".join(map(get_ids, words)) for words in word_chunks), ID_TYPE
        )

    def offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start offsets, end offsets and a mask of safe splice points.

        These models pre-tokenize text with a regex, so a safe token must start a pre-token.
        Pre-tokens at either end are unsafe, as is any position where a special token may be cut off.
        """
        encoding = self._model.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        pretoken_ids = np.array(encoding.word_ids, np.int64)
        added_tokens = self._model.get_added_tokens_decoder().values()
        margin = max((len(token.content) for token in added_tokens), default=0)
        is_interior = (pretoken_ids > 0) & (
            pretoken_ids < pretoken_ids.max(initial=0) - 1
        )
        outside_margins = (starts > margin) & (ends < len(text) - margin)
        return (
            starts,
            ends,
            run_start_mask(pretoken_ids)
            & run_start_mask(starts)
            & is_interior
            & outside_margins,
        )


def _extract_split_pattern(definition: dict) -> regex.Pattern | None:
    """Return the pre-tokenizer regex of a supported lowercasing byte-level model, or None."""
    match definition:
        case {
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"type": "Replace", "pattern": {"Regex": r"\s+"}},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if all("<" in token["content"] for token in definition["added_tokens"]):
            return regex.compile(pattern)
    return None


class _WordIds(dict):
    """Cache mapping UTF-8 words to packed token ids, populated on first access.

    The library spends three quarters of its time per word on preprocessing. To avoid that overhead,
    plain words are split here with the model's own ``pattern``, and their parts are cached as well.
    """

    def __init__(self, model: tokenizers.Tokenizer, pattern: regex.Pattern | None):
        self._model = model
        self._merge = model.model.tokenize
        self._pattern = pattern

    def encode(self, text: str) -> bytes:
        return _pack_ids(self._model.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (self._pattern and _PLAIN_WORD.fullmatch(text)):
            ids = self.encode(text)
        elif (parts := self._pattern.findall(text.lower())) != [text]:
            ids = b"".join([self[part.encode()] for part in parts])
        else:
            byte_level_text = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = _pack_ids([token.id for token in self._merge(byte_level_text)])
        if len(self) >= _WORD_CACHE_SIZE:
            # Evict the newest entries, since common words tend to be cached early.
            for _ in range(_WORD_CACHE_SIZE // 8):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
