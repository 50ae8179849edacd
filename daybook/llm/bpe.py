"""Shuffle-free encoding and decoding of a corpus with a byte-level BPE tokenizer file.

The file uses the JSON format of the ``tokenizers`` library. Its lookup tables (a few megabytes)
are shipped to the tasks, which encode distinct words (:mod:`daybook.llm.merges`) and keep the
results in a bounded cache.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from daybook.llm.batches import (
    select_id_and_text,
    map_rows,
    lengths_to_offsets,
    index_in,
)
from daybook.llm.merges import MergeTable

OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "token_bytes": "binary",
    "decoded": "string",
}
_WORD_CACHE_SIZE = 400_000

# Default split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its token character: itself if printable, else an unused code point."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _flatten_steps(config: dict | None, children_key: str) -> Iterator[dict]:
    if config and config["type"] == "Sequence":
        for child in config[children_key]:
            yield from _flatten_steps(child, children_key)
    elif config:
        yield config


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never produces a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Most whitespace runs are already a single space, and skipping them is much faster.
            irregular_whitespace = regex.compile(r"[^\S ]\s*| \s+")
            return lambda text: irregular_whitespace.sub(" ", text)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            compiled = regex.compile(pattern)
            replacement = content.replace("\\", r"\\")
            return lambda text: compiled.sub(replacement, text)
    raise ValueError(f"unsupported normalizer: {step}")


def _get_pre_tokenizer_pattern(pre_tokenizer: dict | None) -> str:
    match list(_flatten_steps(pre_tokenizer, "pretokenizers")):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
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
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


class Tokenizer:
    """A BPE tokenizer loaded from a file on the driver. Unsupported settings raise ValueError."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._decoder = spec["decoder"] and spec["decoder"]["type"]
        if (
            model["type"] != "BPE"
            or self._decoder not in (None, "ByteLevel")
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or any(
                t[flag]
                for t in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or (
                spec["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        self._normalisers = list(
            map(_build_normaliser, _flatten_steps(spec["normalizer"], "normalizers"))
        )
        self._word = regex.compile(_get_pre_tokenizer_pattern(spec["pre_tokenizer"]))
        self._specials = {token["content"]: token["id"] for token in added_tokens}
        special_patterns = map(
            regex.escape, sorted(self._specials, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        vocab = model["vocab"] | self._specials
        suffix = model["end_of_word_suffix"] or ""
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(merges, len(self._tokens))
        self._inner_ids = np.array(
            [vocab[char] for char in _byte_to_unicode_table()], np.int32
        )
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _byte_to_unicode_table()], np.int32
        )
        self._known_words = pa.array(list(self._specials), pa.string())
        self._known_ids = pa.array(
            [[n] for n in self._specials.values()], pa.list_(pa.int32())
        )

    def _split(self, text: str | None) -> list[str]:
        """Pre-tokenize text into words. Special tokens are matched first and kept whole."""
        words = []
        for segment in self._special.split(text or ""):
            if segment in self._specials:
                words.append(segment)
                continue
            for normalise in self._normalisers:
                segment = normalise(segment)
            words += self._word.findall(segment, concurrent=False)
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        tokens, token_offsets = self.merges.encode(symbols, offsets)
        return pa.ListArray.from_arrays(token_offsets, tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        word_lists = pa.array(
            map(self._split, texts.to_pylist()), pa.list_(pa.string())
        )
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_idx = index_in(dict_encoded.dictionary, self._known_words)
        new_words = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx = np.where(
            cache_idx < 0,
            len(self._known_words) + np.cumsum(cache_idx < 0) - 1,
            cache_idx,
        )
        encodings = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_WORD_CACHE_SIZE
        ]
        self._known_ids = encodings[:_WORD_CACHE_SIZE]
        ids_per_word = encodings.take(cache_idx[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, joining tokens with spaces if no decoder is set."""
        ids = pc.fill_null(token_ids.flatten(), -1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        input_offsets = lengths_to_offsets(
            pc.fill_null(token_ids.value_lengths(), 0).to_numpy()
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            input_offsets
        ]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(_byte_to_unicode_table())
        }
        joined = (
            text.translate(unicode_to_byte)
            for text in pc.binary_join(token_lists, "").to_pylist()
        )
        return pa.array(
            [text.encode("latin-1").decode(errors="replace") for text in joined]
        )


def _pack_little_endian(token_ids: pa.ListArray) -> pa.Array:
    buffers = 4 * token_ids.offsets.to_numpy(), token_ids.values.to_numpy().astype(
        "<u4"
    )
    return pa.Array.from_buffers(
        pa.binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    outputs: Sequence[str] = ("n_tokens", "token_ids"),
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and the requested :data:`OUTPUT_TYPES` columns.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers, the format trainers
    read, and ``decoded`` holds the text decoded from the ids. No special tokens are added, and
    texts and words are never truncated. A null text is treated as empty and has no tokens. Rows
    are encoded independently, including duplicates and rows with a null id. Empty input gives an
    empty result.
    """
    output_funcs = {
        "n_tokens": lambda ids: ids.value_lengths(),
        "token_ids": lambda ids: ids,
        "token_bytes": _pack_little_endian,
        "decoded": tokenizer.decode,
    }

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = tokenizer.encode(texts)
        return {name: output_funcs[name](token_ids) for name in outputs}

    output_ddl = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return map_rows(select_id_and_text(docs), encode_batch, output_ddl)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Special tokens are kept. Null and unknown ids are skipped, and a null list gives an empty text.
    """
    return map_rows(
        encoded_df,
        lambda ids: {"text": tokenizer.decode(ids)},
        "text string",
        inputs=("token_ids",),
    )
