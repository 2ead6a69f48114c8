"""Byte-pair encoding and decoding with the vocabulary of a published tokenizer.

Reads ``tokenizer.json`` files of the kind that marks word ends: text is put in composed
form and lower case, cut into words, and each word's bytes are merged pair by pair in the
order of the merge ranks.

Words repeat, so a worker keeps what it has encoded, up to a fixed number of entries,
until another operator runs in it.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coffer.llm.worker import claim

# Words that a worker keeps encoded, with about 150 bytes each.
KEPT_WORDS = 1_000_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable in Latin-1, else the next from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Vocabulary:
    """The merge ranks and symbols of one tokenizer, and the words encoded so far."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | special).items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # The rank of each pair, by its first and then its second id. Ranks stand in the upper
        # half of a number; the lower half is for a position in the word that is being merged.
        partners: dict[int, dict[int, int]] = {}
        for rank, (first, second) in enumerate(pairs):
            partners.setdefault(self.ids[first], {})[self.ids[second]] = rank << 32
        self.partners = [partners.get(i, {}) for i in range(max(self.ids.values()) + 1)]
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # A byte's first token id, inside a word and at its end.
        self.first_ids = [self.ids[s] for s in _byte_symbols()]
        self.last_ids = [self.ids[s + end] for s in _byte_symbols()]
        # Encoded pieces between white space, and words; a store that is full starts anew.
        self.most_pieces, self.most_words = kept_words * 3 // 10, kept_words * 7 // 10
        self.kept: dict[bytes, bytes] = {}
        self.kept_words: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word.

        Symbols form a doubly linked list. A heap holds the pairs that can merge, lowest
        rank first, then leftmost; an entry that is no longer its position's own is skipped.
        """
        data = word.encode("utf-8", "replace")
        ids = [self.first_ids[b] for b in data]
        ids[-1] = self.last_ids[data[-1]]
        last = len(ids) - 1
        after, before = [*range(1, last + 2)], [*range(-1, last)]
        partners, merged = self.partners, self.merged
        # The heap's entry for the pair that starts at each position, if that pair can merge.
        entries = [partners[a].get(b) for a, b in zip(ids, ids[1:])]
        entries = [rank if rank is None else rank | left for left, rank in enumerate(entries)]
        heap = [e for e in entries if e is not None]
        entries.append(None)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            if entries[left] != entry:
                continue
            right = after[left]
            ids[left] = new = merged[entry >> 32]
            ids[right] = -1
            entries[left] = entries[right] = None
            after[left] = right = after[right]
            if right <= last:
                before[right] = left
                rank = partners[new].get(ids[right])
                if rank is not None:
                    entries[left] = entry = rank | left
                    heappush(heap, entry)
            if left:
                prior = before[left]
                rank = partners[ids[prior]].get(new)
                if rank is None:
                    entries[prior] = None
                else:
                    entries[prior] = entry = rank | prior
                    heappush(heap, entry)
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> bytes:
        found = self.kept_words.get(word)
        if found is None:
            if len(self.kept_words) >= self.most_words:
                self.kept_words.clear()
            found = self.kept_words[word] = _packed(self.merge(word))
        return found

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of any text; special tokens written out in it stand for themselves."""
        if piece.isascii() and piece.isalpha():
            # Letters alone are one word, and special tokens hold other characters too.
            return self.encode_word(piece.lower())
        ids = b""
        for part in self.specials.split(piece) if any(s in piece for s in self.special) else [piece]:
            if part in self.special:
                ids += _packed([self.special[part]])
                continue
            # Each capital sigma is lowered alone, whatever its place in the word.
            plain = (part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")).lower()
            ids += b"".join(map(self.encode_word, self.words.findall(plain)))
        return ids

    def encode(self, text: bytes) -> bytes:
        """Token ids of a UTF-8 text as 32-bit integers. No token spans white space, so the text is cut there first."""
        kept = self.kept
        pieces = text.split()
        for piece in {p for p in pieces if p not in kept}:
            kept[piece] = self.encode_piece(piece.decode("utf-8", "replace"))
        ids = b"".join(map(kept.__getitem__, pieces))
        if len(kept) > self.most_pieces:
            kept.clear()
        return ids


@lru_cache(maxsize=4)
def _loaded(definition: str, kept_words: int) -> Vocabulary:
    return Vocabulary(definition, kept_words)


def _forget_words() -> None:
    _loaded.cache_clear()


def _vocabulary(definition: str, kept_words: int = KEPT_WORDS) -> Vocabulary:
    claim(_forget_words)
    return _loaded(definition, kept_words)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """A tokenizer file's text, sent to every executor once; such files have a few megabytes."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def encode(text: str | Column, tokenizer: Broadcast[str], kept_words: int = KEPT_WORDS) -> Column:
    """Token ids of a text, as array<int>: the whole text, without added start or end tokens. Null counts as empty.

    ``kept_words`` bounds the encoded words that a worker keeps: fewer take less memory and more time.
    """

    def run(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(tokenizer.value, kept_words)
        found = [vocabulary.encode(t.as_py() or b"") for t in texts]
        ends = np.cumsum([0] + [len(x) // 4 for x in found])
        if ends[-1] >= 2**31:
            raise ValueError("a batch has over 2^31 tokens; lower spark.sql.execution.arrow.maxRecordsPerBatch")
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))]))

    return F.arrow_udf(run, "array<int>")((F.col(text) if isinstance(text, str) else text).cast("binary"))


def decode(ids: str | Column, tokenizer: Broadcast[str]) -> Column:
    """The vocabulary strings of token ids, special tokens included, joined by spaces. Null counts as no ids."""

    def run(lists: pa.Array) -> pa.Array:
        strings = _vocabulary(tokenizer.value).strings
        return pa.array([" ".join(map(strings.__getitem__, x.values.to_numpy().tolist() if x.is_valid else ())) for x in lists], pa.string())

    return F.arrow_udf(run, "string")(ids)
