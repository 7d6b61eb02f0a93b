"""Tokenisation with a cache, so each distinct text fragment is encoded only once.

A corpus consists mostly of repeated words. Texts are therefore split into fragments at boundaries
that no token can span, and the ids of cached fragments are reused. The result is exact for
tokenizers that first split text into runs of letters, digits, other symbols and whitespace.
"""

import json
import os
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm import ragged

# Token ids are passed between steps as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODING_BATCH_BYTES = 4 * 2**20

# Encodes strings into a flat array of token ids and the bounds of each string's ids.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_CACHE_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**13

# The split pattern of tokenizers with end-of-word markers, and the accompanying whitespace rule.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_FRAGMENT_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class FragmentCache:
    """An ``Encode`` that caches token ids per fragment and calls ``encode`` only on misses."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._letter_ends = _letter_ends()
        self._known = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = ragged.flat_bytes(texts)
        fragment_bounds = self._cuts(data, text_bounds)
        indices, fragments = ragged.numbered(ragged.as_binary(data, fragment_bounds))
        ids, bounds = ragged.flat_numbers(
            self._ids_of(fragments).take(indices), TOKEN_ID_DTYPE
        )
        return ids, bounds[np.searchsorted(fragment_bounds, text_bounds)]

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the fragment bounds.

        Split at text boundaries, where an ASCII non-letter follows a letter, and where a space or
        newline follows a visible ASCII character.
        """
        candidates = (
            np.flatnonzero((data[2:] < 128) & ((data[2:] | 32) - ord("a") >= 26)) + 2
        )
        current = data[candidates]
        prev = data[candidates - 1]
        after_letter = self._letter_ends[
            data[candidates - 2].astype(np.uint16) << 8 | prev
        ]
        after_visible = (
            ((current == ord(" ")) | (current == ord("\n")))
            & (prev > 32)
            & (prev < 127)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = after_letter | after_visible
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent fragments tend to be cached early.
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        fragment_indices = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(fragment_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            new_fragments = fragments.take(misses)
            ids = ragged.as_binary(*self._encode(new_fragments.cast(pa.string())))
            self._known = pa.concat_arrays([self._known, new_fragments])
            self._ids = pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices)


class DocumentEncoder:
    """Encodes texts using a ``tokenizers`` file and appends ``end_id`` to each.

    No other special tokens are added, and special token strings in the input are encoded as plain
    text. The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_fragments = _is_fragment_safe(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so the fragment cache persists too.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            encode = _build_tokenizers_encoder(worker_state["definition"])
            worker_state["encode"] = (
                FragmentCache(encode) if self._by_fragments else encode
            )
        ids, bounds = worker_state["encode"](texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


def _build_tokenizers_encoder(definition: str) -> Encode:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for chunk in ragged.chunk_slices(
            pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
        ):
            inputs = strings[chunk].to_numpy(zero_copy_only=False).tolist()
            encoded = tokenizer.encode(
                inputs, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(inputs))
            )
        return np.concatenate(ids), ragged.lengths_to_bounds(np.concatenate(counts))

    return encode


def _is_fragment_safe(definition: dict) -> bool:
    """Return whether the tokenizer splits its input and uses only known fragment-safe steps."""
    steps = []
    for component in ("normalizer", "pre_tokenizer"):
        if step := definition.get(component):
            steps += step.get("normalizers") or step.get("pretokenizers") or [step]
    has_split_step = any(
        step["type"] == "Split" or step.get("use_regex") for step in steps
    )
    return (
        has_split_step
        and all(token["special"] for token in definition.get("added_tokens", []))
        and all(
            any(safe_step.items() <= step.items() for safe_step in _FRAGMENT_SAFE_STEPS)
            for step in steps
        )
    )


def _letter_ends() -> np.ndarray:
    """Build a lookup table of byte pairs ending in a letter that stays one after normalisation."""
    ends_in_letter = np.zeros((256, 256), bool)
    for letter in filter(str.isalpha, map(chr, range(0x800))):
        is_legacy_letter = unicodedata.ucd_3_2_0.category(letter).startswith("L")
        if is_legacy_letter and unicodedata.normalize("NFC", letter).lower().isalpha():
            *lead_bytes, last_byte = letter.encode()
            ends_in_letter[lead_bytes or slice(None), last_byte] = True
    return ends_in_letter.ravel()
