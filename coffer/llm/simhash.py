"""SimHash near-duplicates, found through a covering code.

A document's fingerprint has 64 bits, each set when over half the hashes of its word
shingles set it. Documents are linked when their fingerprints differ in few bits.

Links are found at anchor points. A Hamming code covers its space with radius 1: every
word is a codeword or one flip from exactly one. If two words differ in one bit, the
codeword next to the first is at most two flips from the second, so both meet when each
is copied to every codeword within two flips: its nearest one and, for words off the
code, half as many more as the code has bits. Fingerprints are cut into parts so short
that two fingerprints within the allowed distance differ by at most one bit in some part;
the anchors of that part bring them together, and the full fingerprints are compared
there.

Equal fingerprints are one row before any of this, and an anchor links its fingerprints
as trees, not as all pairs, so a large group of copies stays linear.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.llm.components import components
from coffer.llm.text import text_or_empty
from coffer.llm.worker import claim
from coffer.operators.stage import stage

SEED = 42
# Shingles hashed at a time, which bounds the memory a very long text needs.
_CHUNK = 500_000
# Up to so many fingerprints at an anchor are compared with their neighbours in one sweep.
_SWEEP = 8
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    width = min(shingle, len(words))
    counts = np.zeros(64, np.int64)
    for first in range(0, shingles, _CHUNK):
        part = words[first : min(first + _CHUNK, shingles) + width - 1]
        line = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts = np.concatenate(([0], ends[:-width])).tolist()
        stops = (ends[width - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLANES).ravel(), minlength=2048)
        counts += (seen.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * counts > shingles, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and fingerprint (bigint) of every document. A null text is empty, with fingerprint 0."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim()
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and fingerprint (both int64), for every anchor that each fingerprint is copied to."""
    parts = max_bits // 2 + 1
    width = 64 // parts
    check_bits = (width + 1).bit_length() - 1
    length = 2**check_bits - 1
    at, who = [], []
    for part in range(parts):
        word = (prints.view(np.uint64) >> np.uint64(part * width)) & np.uint64(2**length - 1)
        syndrome = np.zeros(len(word), np.int64)
        for j in range(check_bits):
            mask = sum(1 << (i - 1) for i in range(1, length + 1) if i >> j & 1)
            syndrome |= (np.bitwise_count(word & np.uint64(mask)) & 1).astype(np.int64) << j
        flip = np.array([0] + [1 << i for i in range(length)], np.uint64)
        tag = np.uint64(part << length if parts > 1 else 0)
        at.append(word ^ flip[syndrome] | tag)
        who.append(prints)
        for i in range(1, length + 1):
            other = syndrome ^ i
            near = (syndrome != 0) & (other > i)
            at.append(word[near] ^ flip[i] ^ flip[other[near]] | tag)
            who.append(prints[near])
    return np.concatenate(at).view(np.int64), np.concatenate(who)


def _trees(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly the fingerprints which chains of near ones connect."""
    rest = prints
    while len(rest):
        root, rest = rest[0], rest[1:]
        todo = [root]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                todo.extend(found)
                yield found, np.full(len(found), root)


def _links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by anchor, found anchor by anchor."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    small = np.repeat(sizes <= _SWEEP, sizes)
    a, b = [prints[:0]], [prints[:0]]
    for step in range(1, _SWEEP):
        near = small[step:] & (anchor[step:] == anchor[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
        a.append(prints[step:][near])
        b.append(prints[:-step][near])
    for start, size in zip(starts[sizes > _SWEEP], sizes[sizes > _SWEEP]):
        for found, root in _trees(prints[start : start + size], max_bits):
            a.append(found)
            b.append(root)
    return np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all of the distinct ``fingerprint`` values within ``max_bits`` of each other."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, who = anchors(batch.column(0).to_numpy(zero_copy_only=False), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(who)], ["anchor", "fingerprint"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def result() -> pa.RecordBatch:
            at, who = (np.concatenate(x) for x in zip(*held))
            a, b = _links(at, who.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            at, who = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            if not len(at):
                continue
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(at, at[-1]))
            if whole or held and held[-1][0][-1] != at[-1]:
                held.append((at[:whole], who[:whole]))
                yield result()
                held = []
            held.append((at[whole:], who[whole:]))
        if held:
            yield result()

    copied = prints.select("fingerprint").mapInArrow(spread, "anchor bigint, fingerprint bigint")
    return copied.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a bigint, b bigint")


def _components(found: DataFrame, max_bits: int) -> DataFrame:
    """Every distinct ``fingerprint`` with first_id, the smallest doc_id that has it, and its component."""
    distinct = stage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    names = components(linked_fingerprints(distinct, max_bits))
    return distinct.join(names, distinct["fingerprint"] == names["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's doc_id, fingerprint (bigint) and component_id, the smallest doc_id it is linked to.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    links chain. Texts shorter than a shingle are one shingle, and all texts without
    words share fingerprint 0, which links like any other. A document linked to none is
    its own component. Other columns are ignored and repeated rows stay.
    """
    found = stage(fingerprints(docs, shingle, text, doc_id), "fingerprints")
    named = _components(found, max_bits)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stage(named.join(smallest, "component").select("fingerprint", "component_id"), "near-duplicate-classes")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int, max_bits: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, a null id last, with the columns of ``docs``.

    A document is its id and fingerprint together: different texts that share an id, or have
    none, are documents of their own, and of rows that repeat both a single one stays. The
    rows' fingerprints are computed anew, which takes less room than a stored copy of ``docs``.
    """

    def compute(texts: pa.Array) -> pa.Array:
        claim()
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    named = _components(stage(fingerprints(docs, shingle, text, doc_id), "fingerprints"), max_bits)
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first")
    stay = named.groupBy("component").agg(first).select(_id_key("first.first_id"), "first.fingerprint")
    rows = docs.select(
        F.struct("*").alias("row"), _id_key(doc_id), F.arrow_udf(compute, "bigint")(text_or_empty(text).cast("binary")).alias("fingerprint")
    )
    # Repeats go before the join, each task its own first, so that none gathers all copies of a text without ids.
    return rows.dropDuplicates(["id_key", "fingerprint"]).join(stay, ["id_key", "fingerprint"]).select("row.*")


def _id_key(doc_id: str) -> Column:
    """The id as text, empty for null, so that null ids join too."""
    return F.coalesce(F.col(doc_id).cast("bigint").cast("string"), F.lit("")).alias("id_key")
