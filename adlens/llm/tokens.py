"""Token ids of whole Arrow text columns from a byte-level BPE tokenizer file.

Such a tokenizer splits a text before each single space that precedes a word, so the parts can be
encoded on their own. Every distinct part is encoded once and its ids are reused. New parts are encoded
many at a time as one text; the bytes that each id stands for tell where a part's ids end.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from adlens.llm.words import text_bytes

# Per Python worker, which keeps them while later stages run: some 20 MB. Frequent parts come early, later ones are encoded each time.
CACHED_PARTS = 100_000
JOINED_PARTS = 100  # encoded as one text

# Bytes that can follow a space only as the start of a character that isn't white space.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[33:127] = _WORD_BYTE[0xC3:0xE1] = _WORD_BYTE[0xE4:0xF5] = True


class BatchTokenizer:
    """Encodes text columns; strings of special tokens count as ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already keep every core busy
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        # A byte-level token is spelled with one character for each of its bytes.
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.widths[number] = len(token)

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, from texts of many parts. Only a part that opens with a space and a word may follow another."""
        texts = []
        for part in parts:
            if texts and len(texts[-1]) < JOINED_PARTS and part[0] == " " and part[1:] and not part[1].isspace():
                texts[-1].append(part)
            else:
                texts.append([part])
        ids = array("i")
        for encoding in self.tokenizer.encode_batch_fast(["".join(t) for t in texts], add_special_tokens=False):
            ids.extend(encoding.ids)
        reached = self.widths[np.frombuffer(ids, np.int32)].cumsum()
        wanted = np.fromiter((len(p.encode()) for p in parts), np.int64, len(parts)).cumsum()
        ends = ((np.searchsorted(reached, wanted) + 1) * ids.itemsize).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as 32-bit integers."""
        found = [self.known.get(p) for p in parts]
        new = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(new), 5_000):
            some = new[at:at + 5_000]
            for i, ids in zip(some, self._encode([parts[i] for i in some]), strict=True):
                found[i] = ids
                if len(self.known) < CACHED_PARTS:
                    self.known[parts[i]] = found[i]
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column one after another, and each row's offsets into them."""
        raw, offsets = text_bytes(column)
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(raw) + 1, bool)
        cut[:-2] = (raw[:-1] == 32) & _WORD_BYTE[raw[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw))
        coded = parts.dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        firsts = np.cumsum(sizes) - sizes
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        at = np.repeat(firsts[which] - ends[:-1], sizes[which])
        at += np.arange(ends[-1])
        return flat[at], ends[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def batch_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer of a file, kept with its known parts for later tasks of the same Python worker."""
    return BatchTokenizer(path)
