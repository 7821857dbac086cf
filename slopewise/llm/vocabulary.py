"""Load the vocabulary and pre-tokenizer of a byte-level BPE tokenizer from its JSON file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import groupby
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Default split pattern for a byte-level pre-tokenizer, used when the file does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In token strings, printable bytes map to themselves and the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]


class Vocabulary:
    """A parsed tokenizer file. Raises ValueError if the file uses unsupported settings."""

    def __init__(self, path: str) -> None:
        self.settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = self.settings["model"]
        added_tokens = self.settings["added_tokens"]
        _require_supported(model["type"] == "BPE", "a model other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[option] for token in added_tokens),
                f"an added token with {option}",
            )
        decoder = (self.settings["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        self.decodes_bytes = decoder is not None
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]

    def spellings(self) -> list[bytes | None]:
        """Return the decoded bytes for each token id, or the literal token as UTF-8 if the file has no decoder."""
        tokens = self.ids | self.special_ids
        unicode_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        id_to_bytes: list[bytes | None] = [None] * (max(tokens.values()) + 1)
        for token, token_id in tokens.items():
            is_byte_level = self.decodes_bytes and set(token) <= unicode_to_byte.keys()
            id_to_bytes[token_id] = (
                bytes(map(unicode_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        return id_to_bytes


class PreTokenizer:
    """Normalizes text and splits it into pre-tokens that are encoded independently.

    Python and the tokenizers library support different Unicode versions. Text with characters recent
    enough to be affected falls back to the library's slower normalizer and pre-tokenizer.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        settings = vocabulary.settings
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(settings["normalizer"], "normalizers")
        ]
        self._piece = regex.compile(
            _get_pre_tokenizer_pattern(
                _get_steps(settings["pre_tokenizer"], "pretokenizers")
            )
        )
        self._young = _newer_unicode_pattern()
        fallback_settings = settings | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_settings))

    def pieces(self, text: str) -> list[str]:
        if not text.isascii() and self._young.search(text):
            normalized = (
                self._library.normalizer.normalize_str(text)
                if self._normalizers
                else text
            )
            return [
                normalized[start:end]
                for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._piece.findall(text)


def _require_supported(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"tokenizers with {feature} are not supported")


def _get_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # The tokenizers library lowercases each character independently, so sigma never takes its word-final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(regex.sub, pattern, step["content"].replace("\\", r"\\"))
    _require_supported(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"the normalizer {step['type']}"
    )
    return partial(unicodedata.normalize, step["type"])


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"tokenizers with the pre-tokenizer {steps} are not supported")


def _newer_unicode_pattern() -> re.Pattern:
    """Build a regex matching any character not assigned in the Basic Multilingual Plane of Unicode 3.2."""
    runs = groupby(
        range(0x10000),
        lambda code: unicodedata.ucd_3_2_0.category(chr(code)) not in ("Cn", "Cs"),
    )
    assigned_ranges = [list(codes) for is_assigned, codes in runs if is_assigned]
    return re.compile(
        "[^"
        + "".join(rf"\u{codes[0]:04x}-\u{codes[-1]:04x}" for codes in assigned_ranges)
        + "]"
    )
