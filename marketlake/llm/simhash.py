"""Near-duplicate documents by SimHash, found with a Gray-order index.

Each text gets a 64-bit fingerprint from the hashes of its word shingles;
similar texts differ in few bits. Two fingerprints within the distance agree
on at least one of ``distance + 1`` blocks of bits, so each fingerprint is
filed under the value of every block, and the rows of a value meet in one
task. There they are sorted by Gray rank, which puts fingerprints that share
long bit patterns side by side. Runs of neighbours form a tree whose nodes
hold the bits that all fingerprints below share. Comparing two nodes counts
the shared bits that differ; once there are too many, all pairs below are
dropped at once.

Only one fingerprint stands for any number of equal ones, and a task reports
for each fingerprint one link to its group, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import connected_components
from marketlake.llm.memory import release_unused
from marketlake.llm.storage import stored

_FANOUT = 8
_BLOCK_PAIRS = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, A-Z in lower case; 0 without words.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42).
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree over fingerprints sorted by ``key`` and Gray rank.

    Level 0 holds the fingerprints; a node above has up to eight neighbours of
    one key below it and the bits set (``ones``) or clear (``zeros``) in all.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), keys))
        keys, codes = keys[self.order], codes[self.order]
        self.ones, self.zeros, self.first = [codes], [~codes], [np.arange(len(codes) + 1)]
        self.leaf = [np.arange(len(codes))]
        while True:
            new_key = np.append(True, keys[1:] != keys[:-1])
            place = np.arange(len(keys)) - np.maximum.accumulate(np.where(new_key, np.arange(len(keys)), 0))
            starts = np.flatnonzero(place % _FANOUT == 0)
            if len(starts) == len(keys):
                break
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], starts))
            self.zeros.append(np.bitwise_and.reduceat(self.zeros[-1], starts))
            self.first.append(np.append(starts, len(keys)))
            self.leaf.append(self.leaf[-1][starts])
            keys = keys[starts]
        self.groups = np.arange(len(codes))  # the smallest known member of each one's group

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.groups[a], self.groups[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.groups, np.maximum(a, b), np.minimum(a, b))
            while (self.groups[self.groups] != self.groups).any():
                self.groups = self.groups[self.groups]

    def _settled(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs of nodes below which everything is in one group already."""
        low = np.minimum.reduceat(self.groups, self.leaf[level])
        high = np.maximum.reduceat(self.groups, self.leaf[level])
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])

    def link(self, distance: int) -> np.ndarray:
        """For each fingerprint given, one of its group under links of at most
        ``distance`` differing bits between fingerprints of one key."""
        top = len(self.first) - 1
        nodes = np.arange(len(self.ones[top]))
        stack = [(top, nodes[i : i + _BLOCK_PAIRS], nodes[i : i + _BLOCK_PAIRS]) for i in range(0, len(nodes), _BLOCK_PAIRS)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                other = a != b
                self._unite(a[other], b[other])
                continue
            if len(a) > _BLOCK_PAIRS // 8:
                open_pairs = ~self._settled(level, a, b)
                a, b = a[open_pairs], b[open_pairs]
            first, child = self.first[level], np.arange(_FANOUT)
            left, right = first[a][:, None, None] + child[:, None], first[b][:, None, None] + child
            inside = (left < first[a + 1][:, None, None]) & (right < first[b + 1][:, None, None]) & (left <= right)
            left, right = np.broadcast_to(left, inside.shape)[inside], np.broadcast_to(right, inside.shape)[inside]
            ones, zeros = self.ones[level - 1], self.zeros[level - 1]
            differ = np.bitwise_count((ones[left] & zeros[right]) | (zeros[left] & ones[right]))
            left, right = left[differ <= distance], right[differ <= distance]
            near_last = np.argsort(left - right, kind="stable")  # neighbours are compared first
            left, right = left[near_last], right[near_last]
            stack += [(level - 1, left[i : i + _BLOCK_PAIRS], right[i : i + _BLOCK_PAIRS]) for i in range(0, len(left), _BLOCK_PAIRS)]
        groups = np.empty(len(self.order), np.int64)
        groups[self.order] = self.order[self.groups]
        return groups


def simhash_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3, task_rows: int = 200_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over
    links. A text of fewer words than a shingle is one shingle. NULL and empty
    texts have fingerprint zero and are linked like any other. Rows with a
    NULL ``doc_id`` are kept; if their group has no other row, their component
    is NULL. Repeated rows are kept. Other columns are not read.
    """

    @F.arrow_udf("long")
    def codes(texts: pa.Array) -> pa.Array:
        release_unused()
        found = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    def link_slice(table: pa.Table) -> pa.Table:
        codes = table["code"].to_numpy().view(np.uint64)
        groups = GrayIndex(table["block"].to_numpy(), codes).link(distance)
        linked = np.flatnonzero(groups != np.arange(len(groups)))
        node = table["node"]
        return pa.table({"node": node.take(pa.array(linked)), "other": node.take(pa.array(groups[linked]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = stored(docs.select("doc_id", codes("text").alias("code")))
    distinct = stored(marked.groupBy("code").agg(F.min("doc_id").alias("node")))
    blocks, width = distance + 1, 64 // (distance + 1)
    values = [F.shiftrightunsigned("code", width * i).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(i << width) for i in range(blocks)]
    filed = distinct.dropna().select("code", "node", F.explode(F.array(*values)).alias("block"))
    slices = max(1, distinct.count() * blocks // task_rows)
    slices = max(slices, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    links = filed.groupBy(F.pmod(F.xxhash64("block"), F.lit(slices))).applyInArrow(link_slice, f"node {kind}, other {kind}")
    components = connected_components(links)
    known = distinct.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    joined = marked.join(stored(known), "code")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
