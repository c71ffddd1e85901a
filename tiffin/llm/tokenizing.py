"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word.

Byte-level BPE pre-tokenizes a text with a fixed regex and never merges across the splits. A text can
therefore be split wherever the regex is guaranteed to split, and the ids of each piece cached.
"""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tiffin.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, concat_ranges, split

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# This byte never occurs in valid UTF-8, so it can separate texts and pad pieces.
_FILLER = b"\xff"
_KEY_BYTES = 24
_IDS_PER_SLOT = 8
_PIECES_AT_ONCE = 2**15
_WORDS_PER_CALL = 64

# Lead bytes of characters that are never whitespace; all non-ASCII whitespace starts with C2 or E1 to E3.
_PRINTABLE = bytes(range(0x21, 0x7F))
_NOT_BLANK = _PRINTABLE + bytes(
    lead for lead in range(0xC3, 0xF5) if lead not in (0xE1, 0xE2, 0xE3)
)
_IS_NOT_BLANK = bytes(byte in _NOT_BLANK for byte in range(256))
_WORD_OPENINGS = frozenset(bytes([ord(" "), byte]) for byte in _NOT_BLANK)
_PADDING = np.frombuffer(
    b"".join(
        bytes(length) + _FILLER * (_KEY_BYTES - length)
        for length in range(_KEY_BYTES + 1)
    ),
    np.uint64,
).reshape(_KEY_BYTES + 1, -1)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Texts are never truncated or padded, regardless of the tokenizer config. Up to ``2 ** slot_bits``
    pieces are cached, at about 50 bytes each.
    """

    def __init__(self, definition: str, end_id: int, slot_bits: int = 20):
        self._definition = definition
        self._slot_bits = slot_bits
        self.end_id = end_id

    @cached_property
    def n_ids(self) -> int:
        """The largest token id plus one."""
        return max(self.end_id, *self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array."""
        if self._memory is None:
            return [self._encode_whole(text) for text in texts]
        has_added_token = [
            any(token in text for token in self._markers) for text in texts
        ]
        encoded = self._encode_pieces(
            [b"" if bypass else text for text, bypass in zip(texts, has_added_token)]
        )
        return [
            self._encode_whole(text) if bypass else ids
            for text, bypass, ids in zip(texts, has_added_token, encoded)
        ]

    def _encode_whole(self, text: bytes) -> np.ndarray:
        return np.array(
            [
                *self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                self.end_id,
            ],
            "<u4",
        )

    def _encode_pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        data = _FILLER.join(texts) + _FILLER * (_KEY_BYTES + 1)
        text_bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        is_split = _find_safe_split_points(data)
        is_split[text_bounds] = is_split[text_bounds[1:] - 1] = True
        splits = np.flatnonzero(is_split)

        batch_starts = range(0, len(splits) - 1, _PIECES_AT_ONCE)
        ids, counts = zip(
            *(
                self._memory.look_up(data, splits[i : i + _PIECES_AT_ONCE + 1])
                for i in batch_starts
            )
        )
        id_bounds = sizes_to_offsets(np.concatenate(counts))[
            np.searchsorted(splits, text_bounds)
        ]
        return split(np.concatenate(ids, dtype="<u4"), id_bounds)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _markers(self) -> list[bytes]:
        """The added tokens, such as an end-of-text token, which are matched before pre-tokenization."""
        return [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _memory(self) -> "_PieceMemory | None":
        if not _is_plain_byte_level_bpe(json.loads(self._definition)):
            return None
        return _PieceMemory(self._tokenizer, self.end_id, self.n_ids, self._slot_bits)


def read_tokenizer(tokenizer_path: str | None = None) -> str:
    """Read a tokenizer's JSON file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return path.read_text(encoding="utf-8")


class _PieceMemory:
    """A fixed-size, direct-mapped cache from a piece's bytes to its token ids. A collision evicts the older entry.

    Each slot has four integers: three hold the full padded piece, and the fourth packs the offset and count of its ids.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, n_ids: int, slot_bits: int):
        self._tokenizer = tokenizer
        self._slot_bits = slot_bits
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._ids = np.zeros(
            _IDS_PER_SLOT * len(self._slots), np.min_scalar_type(n_ids - 1)
        )
        self._n_ids = 1
        self._ids[0] = end_id

    def look_up(self, data: bytes, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and id counts of the pieces between splits. ``_FILLER`` maps to the end id."""
        if self._n_ids > (_IDS_PER_SLOT - 1) * len(self._slots):
            self._slots[:], self._n_ids = 0, 1
        starts, lengths = splits[:-1], np.diff(splits)
        key_view = np.ndarray(
            (len(data) - _KEY_BYTES + 1,), f"V{_KEY_BYTES}", data, strides=(1,)
        )
        keys = key_view[starts].view(np.uint64).reshape(-1, 3)
        keys |= _PADDING.take(lengths, axis=0, mode="clip")
        slots = (
            (keys[:, 0] * GOLDEN_RATIO_64 ^ keys[:, 1]) * GOLDEN_RATIO_64 ^ keys[:, 2]
        ) * GOLDEN_RATIO_64
        slots = (
            (slots ^ (slots >> 32)) * GOLDEN_RATIO_64 >> (64 - self._slot_bits)
        ).view(np.int64)

        cached = self._slots.take(slots, axis=0)
        entries = cached[:, 3].astype(np.int64)
        key_diff = (
            (cached[:, 0] ^ keys[:, 0])
            | (cached[:, 1] ^ keys[:, 1])
            | (cached[:, 2] ^ keys[:, 2])
        )
        is_separator = keys[:, 0] == _PADDING[0, 0]
        entries[is_separator] = 1
        misses = np.flatnonzero(
            ((key_diff != 0) | (lengths >= _KEY_BYTES)) & ~is_separator
        )
        entries[misses] = self._learn(
            [
                data[a:b]
                for a, b in zip(splits[misses].tolist(), splits[misses + 1].tolist())
            ]
        )
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], entries[cacheable].view(np.uint64)]
        )

        counts = entries & 0xFFFFFFFF
        return self._ids.take(concat_ranges(entries >> 32, counts)), counts

    def _learn(self, pieces: list[bytes]) -> list[int]:
        """Encode pieces and store their ids. Words with a leading space can be joined and encoded together."""
        unique_pieces = dict.fromkeys(pieces)
        words = [piece for piece in unique_pieces if piece[:2] in _WORD_OPENINGS]
        others = [piece for piece in unique_pieces if piece[:2] not in _WORD_OPENINGS]
        joined = [
            b"".join(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        texts = [text.decode() for text in joined + others]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

        ordered = words + others
        bounds = self._n_ids + np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, ordered))),
        )
        if bounds[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._n_ids], ids])
        self._ids[self._n_ids : bounds[-1]] = ids
        self._n_ids = int(bounds[-1])
        entry_by_piece = dict(
            zip(ordered, (bounds[:-1] << 32 | np.diff(bounds)).tolist())
        )
        return [entry_by_piece[piece] for piece in pieces]


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex always splits, regardless of wider context.

    It splits before a word's leading space, between an ASCII letter and a following ASCII
    non-letter, and after a single newline between two words.
    """
    raw = np.frombuffer(data, np.uint8)
    not_blank = np.frombuffer(data.translate(_IS_NOT_BLANK), bool)
    is_letter = (raw | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(raw), bool)
    is_split[:-1] = (raw[:-1] == ord(" ")) & not_blank[1:]
    is_split[1:] |= is_letter[:-1] & ~is_letter[1:] & (raw[1:] < 0x80)
    is_split[2:] |= not_blank[:-2] & (raw[1:-1] == ord("\n")) & not_blank[2:]
    return is_split


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens concatenate to exactly the input bytes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            " " in token["content"] for token in definition.get("added_tokens", [])
        )
    )
