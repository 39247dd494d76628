"""Text encoding with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloft.llm import arrays, characters
from tallyloft.llm.words import is_space, joined_bytes

# Each worker's cache uses 32 MB for the piece entries and about as much for their token ids.
REMEMBERED_PIECES = 1 << 21
REMEMBERED_IDS = 1 << 23
PIECES_PER_CALL = 200

_CACHE_ENTRY_DTYPE = np.dtype(
    [("check", np.uint64), ("start", np.int32), ("count", np.int32)]
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


class Encoder:
    """Caching equivalent of ``Tokenizer.encode`` without special tokens, padding or truncation.

    A byte-level tokenizer never merges across the whitespace before a word, or between a letter and
    the punctuation after it. Texts are split at these boundaries and, since most pieces recur,
    their token ids are cached. One hash of a piece selects its cache slot, and a second 64-bit hash
    must match for a hit. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.greatest_id = max(vocab.values())
        self._may_cut = self._is_byte_level(vocab) and all(
            map(_is_split_safe, added_tokens.values())
        )

        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        texts = characters.decode_texts(texts)
        if not self._may_cut:
            return [np.array(ids, np.uint32) for ids in self._tokenize(texts)]
        data, text_offsets = joined_bytes(pa.array(texts, pa.large_string()), b"")
        is_boundary = self._cuts(data)
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        entries = self._entries(data, boundaries[:-1], boundaries[1:])
        ids = self._ids.take(arrays.concat_ranges(entries["start"], entries["count"]))
        id_offsets = arrays.counts_to_offsets(entries["count"])[
            np.searchsorted(boundaries, text_offsets)
        ]
        if self._used > REMEMBERED_IDS:
            self._forget()
        return np.split(ids, id_offsets[1:-1])

    def _forget(self) -> None:
        self._slots = np.zeros(REMEMBERED_PIECES, _CACHE_ENTRY_DTYPE)
        self._ids, self._used = np.empty(REMEMBERED_IDS, np.uint32), 0

    def _entries(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cache entry of each piece, encoding and caching any misses first."""
        slots = arrays.hash_buckets(
            arrays.span_hashes(data, starts, ends), len(self._slots)
        )
        checksums = arrays.span_hashes(data, starts, ends, seed=1)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["check"] != checksums)
        unique_indices, inverse = arrays.factorize_keys(
            slots[misses], checksums[misses]
        )
        new_pieces = misses[unique_indices]
        lengths = ends[new_pieces] - starts[new_pieces]
        ids, offsets = self._encode_pieces(
            data.take(arrays.concat_ranges(starts[new_pieces], lengths)), lengths
        )

        new_entries = np.empty(len(new_pieces), _CACHE_ENTRY_DTYPE)
        new_entries["check"], new_entries["count"] = checksums[new_pieces], np.diff(
            offsets
        )
        new_entries["start"] = self._used + offsets[:-1]
        self._slots[slots[new_pieces]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], ids])
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _encode_pieces(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode consecutive pieces and return their token ids and per-piece offsets.

        A tokenizer call costs more than encoding a word, so pieces are concatenated wherever their
        tokens cannot merge. The offsets are then recovered from the byte length of each token.
        """
        content = data.tobytes()
        offsets = arrays.counts_to_offsets(lengths)
        is_chunk_start = ~self._cuts(data)[offsets] | np.append(lengths == 1, True)
        is_chunk_start[::PIECES_PER_CALL] = True
        chunks = [
            content[start:end].decode()
            for start, end in pairwise(offsets[is_chunk_start])
        ]
        ids = np.fromiter(chain.from_iterable(self._tokenize(chunks)), np.uint32)
        return ids, np.searchsorted(
            arrays.counts_to_offsets(self._token_bytes[ids]), offsets
        )

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space(data[:-1]) & self._begins_word.take(data[1:])
        is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
        return is_boundary

    def _is_byte_level(self, vocab: dict[str, int]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        if self._tokenizer.normalizer is not None or not isinstance(
            pre_tokenizer, ByteLevel
        ):
            return False
        affix_attrs = ("continuing_subword_prefix", "end_of_word_suffix")
        no_affixes = not pre_tokenizer.add_prefix_space and not any(
            getattr(model, a, "") for a in affix_attrs
        )
        return (
            no_affixes
            and pre_tokenizer.use_regex
            and vocab.keys() >= set(ByteLevel.alphabet())
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """Return this worker's encoder for the given tokenizer JSON, cached across tasks."""
    return Encoder(tokenizer_json)


def _is_split_safe(token) -> bool:
    """Return whether an added token matches the same way in split pieces as in the whole text."""
    content = np.frombuffer(token.content.encode(), np.uint8)
    has_delimiter = (is_space(content) | _IS_PUNCTUATION[content]).any()
    return not (has_delimiter or token.lstrip or token.rstrip or token.single_word)
