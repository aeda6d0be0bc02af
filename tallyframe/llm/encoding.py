"""Texts to token ids with an existing byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
import string
import struct
import sys
import types

import numpy as np
import regex
from tokenizers import Tokenizer

# The pattern by which byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Marks that are neither letters nor digits; a row of them behind a word is a part of its own.
MARKS = string.punctuation
# Chunks, and parts of chunks, whose ids one encoder remembers at most (about 150 MB); then it starts afresh.
REMEMBERED_CHUNKS, REMEMBERED_PARTS = 400_000, 200_000


def read_tokenizer(path: str | None, name: str) -> str:
    """The definition of a tokenizer: the file ``path``, or ``name`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1 characters
    stand for themselves, the other bytes for the letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Remembered(dict):
    """Ids by text; those of a new text are worked out when it is first looked up."""

    def __init__(self, encode, most: int) -> None:
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(self) >= self._most:
            self.clear()
        self[text] = ids
        return ids


class TextEncoder:
    """Encodes whole texts to ids, each a little-endian unsigned 32-bit integer.

    A byte-level vocabulary never merges across a blank that stands before a visible character.
    Texts are therefore cut there and each distinct chunk is encoded once, which gives the same ids
    as encoding the text in one piece. Other vocabularies encode each text in one piece, and so are
    texts in which a token added to the vocabulary is written out: it becomes that token's id.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self._added = [token["content"] for token in spec.get("added_tokens") or []]
        split = spec.get("pre_tokenizer") or {}
        self._by_chunk = (
            spec.get("normalizer") is None
            and spec["model"]["type"] == "BPE"
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._chunks = _Remembered(self._encode_word, REMEMBERED_CHUNKS)
        self._parts = _Remembered(self._encode_part, REMEMBERED_PARTS)

    def _encode_part(self, part: str) -> bytes:
        """The ids of one match of the split pattern."""
        letters = part.encode("utf-8").decode("latin-1").translate(self._letters)
        ids = [token.id for token in self._model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """The ids of a blank and the text behind it, up to the next blank."""
        if not word or word[0].isspace():
            raise KeyError(word)  # part of a longer run of white space
        # Most chunks are a word, or one with marks behind it; these need no pattern.
        core = word.rstrip(MARKS)
        if not core.isalpha():
            return self._encode_stretch(" " + word)
        if len(core) == len(word):
            return self._encode_part(" " + word)
        return self._chunks[core] + self._parts[word[len(core) :]]

    def _encode_stretch(self, text: str) -> bytes:
        """The ids of a stretch of text that nothing merges into from outside."""
        return b"".join(map(self._parts.__getitem__, SPLIT_PATTERN.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null and empty texts have none."""
        if not text:
            return b""
        if not self._by_chunk or any(token in text for token in self._added):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            return self._encode_stretch(first) + b"".join(map(self._chunks.__getitem__, rest))
        except KeyError:  # a run of white space holds a blank, so it must not be cut everywhere
            first, *rest = re.split(r" (?=\S)", text)
        return self._encode_stretch(first) + b"".join(map(self._chunks.__getitem__, rest))


def worker_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python process. Spark runs one task after another in a worker, and each
    goes on with the chunks that those before it have encoded."""
    state = sys.modules.setdefault("tallyframe_worker_state", types.ModuleType("tallyframe_worker_state"))
    if getattr(state, "definition", None) != definition:
        state.definition, state.encoder = definition, TextEncoder(definition)
    return state.encoder
