"""Load tokenizer files and derive where text can be split without changing its token count."""

import json
import re
import string
import sys
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from studylake.llm.arrays import sizes_to_offsets
from studylake.llm.texts import NON_SPACE, Texts

_ALL_BYTES = bytes([True] * 256)
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# The pre-tokenizer used by vocabularies with end-of-word suffixes. It drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that can be applied to each pre-token independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class Vocabulary(Protocol):
    """A tokenizer that can be serialized to workers. `alphabet` and `cuts` feed `Texts.spans`."""

    alphabet: bytes
    cuts: np.ndarray

    def prepared(self, texts: Texts) -> Texts:
        """Add anything the tokenizer inserts once per text, such as a leading space."""

    def length(self, pretoken: str) -> int:
        """Return the number of tokens in one pre-token of a prepared text."""


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece `.model` file, or any other file as `tokenizers` JSON."""
    file = Path(path)
    if file.suffix == ".model":
        return _SentencePieceVocabulary(file.read_bytes())
    return _JsonVocabulary(file.read_text(encoding="utf-8"))


class _JsonVocabulary:
    def __init__(self, definition: str):
        self._definition = definition
        self.alphabet, self.cuts = _derive_split_rule(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def prepared(self, texts: Texts) -> Texts:
        return texts

    def length(self, pretoken: str) -> int:
        return len(self._tokenizer.encode(pretoken, add_special_tokens=False))


class _SentencePieceVocabulary:
    """A model whose pieces have spaces only as a prefix: a pre-token is a word plus that prefix."""

    def __init__(self, model: bytes):
        if not _respects_word_boundaries(SentencePieceProcessor(model_proto=model)):
            raise ValueError("This tokenizer's pre-tokens cannot be counted one by one")
        self._model, self.alphabet = model, _ALL_BYTES
        self.cuts = np.zeros((256, 256), bool)
        self.cuts[:, ord(" ")] = True
        self.cuts[[ord(" "), _SPACE_MARKER.encode()[-1]]] = False

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _lead_length(self) -> int:
        return len(self._processor.encode("a"))

    def prepared(self, texts: Texts) -> Texts:
        non_empty = texts.sizes > 0
        data = np.insert(
            np.frombuffer(texts.data, np.uint8), texts.offsets[:-1][non_empty], ord(" ")
        )
        return Texts(data.tobytes(), sizes_to_offsets(texts.sizes + non_empty))

    def length(self, pretoken: str) -> int:
        # Prepend a dummy word to absorb the space that the model adds before every text.
        return len(self._processor.encode("a" + pretoken)) - self._lead_length


def _respects_word_boundaries(processor: SentencePieceProcessor) -> bool:
    """Check that normalization only escapes spaces and prepends one, and no piece spans words."""
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    probe = f"  {characters}  "
    pieces = map(processor.id_to_piece, range(len(processor)))
    preserves_text = processor.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARKER
    )
    return preserves_text and not any(
        map(re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search, pieces)
    )


def _derive_split_rule(config: dict) -> tuple[bytes, np.ndarray]:
    """Return the pre-token alphabet and a mask of byte pairs that always mark a boundary.

    Only ASCII byte pairs are split. Other adjacent pre-tokens stay joined and are looked up as one.
    """
    normalizers = _steps(config["normalizer"], "normalizers")
    first, *rest = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    added_tokens = config["added_tokens"]
    drops_space = first == _WORD_SPLIT
    is_byte_level = (
        first.get("type") == "ByteLevel" and first.get("use_regex", True) and not rest
    )
    if (
        not (drops_space or is_byte_level and not first["add_prefix_space"])
        or any(step not in _LOCAL_NORMALIZERS for step in normalizers)
        or any(_depends_on_context(token, bool(normalizers)) for token in added_tokens)
    ):
        raise ValueError("This tokenizer's pre-tokens cannot be counted one by one")
    split_mask = np.zeros((256, 256), bool)

    def split_between(left: str, right: str) -> None:
        split_mask[np.ix_(list(left.encode()), list(right.encode()))] = True

    letters = string.ascii_letters
    digits = string.digits
    punctuation = string.punctuation
    split_between(letters + digits + punctuation, string.whitespace)
    split_between(letters, digits + punctuation)
    split_between(digits, letters + punctuation + digits * drops_space)
    split_between(punctuation, digits)
    split_between(punctuation.replace("'", ""), letters)
    for token in added_tokens:
        content = list(token["content"].encode())
        split_mask[content[:-1], content[1:]] = False
    return NON_SPACE if drops_space else _ALL_BYTES, split_mask


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _depends_on_context(token: dict, has_normalizer: bool) -> bool:
    """Check whether matching an added token requires more than an exact byte match."""
    return (
        any(token[option] for option in ("single_word", "lstrip", "rstrip"))
        or (token["normalized"] and has_normalizer)
        or any(character.isspace() for character in token["content"])
    )
