"""Removing passages that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Such strings are found by sorting: suffixes that
share their first ``length`` bytes become neighbours, and each is compared with
the smallest document among them. How much longer a match is does not matter,
since the next positions then match as well.

Sorting every suffix of a corpus would move many times its size, so the work
is narrowed first, without losing a match:

1. Texts are dealt to chunks. In every window of ``length`` bytes, the
   substring of half that length with the smallest hash is the window's
   anchor. Equal windows have equal anchors, and neighbouring windows mostly
   share one. Chunks send short codes of their anchors to blocks, which
   answer which of them occur in more than one document.
2. Stretches of text around repeated anchors go to the block of their anchor,
   equal stretches of a chunk only once. A block sorts the suffixes of its
   stretches by their first ``length`` bytes and marks those with a match in an earlier document.
3. The chunks turn the marks into removed bytes.

An anchor in very many documents would bring a stretch from each of them to
one block. Its windows are dealt one by one instead, by their own hash.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.llm.memory import release_unused
from marketlake.llm.text import mixed, powers, span_hashes, utf8_rows
from marketlake.llm.text import _BASE, _BASE_INVERSE

_SLICE_BITS = 17
_SORTED_AT_ONCE = 1 << 18  # suffixes
_MESSAGE = "chunk long, block long, part int, body binary, extra binary, ids binary"


@dataclass
class Stretches:
    """Runs of consecutive windows that share an anchor: first window, number
    of windows, hash of the anchor and row of the document."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    row: np.ndarray


def find_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    """All windows of ``length`` bytes that lie within a row, by anchor."""
    gram, found = length // 2, []
    ends, starts = offsets[1:], offsets[:-1]
    last_windows = np.maximum(starts, ends - length + 1)  # from here to the row's end no window fits
    size = (1 << _SLICE_BITS) - length
    for at in range(0, max(len(data) - length + 1, 0), size):
        piece = data[at : at + size + length - 1]
        n = len(piece)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
        hashes = mixed((sums[gram:] - sums[:-gram]) * powers(_BASE_INVERSE, n)[: n - gram + 1])
        place = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << _SLICE_BITS) - 1)
        least, span, width = (hashes & ~low) | place, 1, length - gram + 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        anchor = (least & low).astype(np.int64)
        steps = np.zeros(len(anchor) + 1, np.int32)
        near = slice(np.searchsorted(ends, at, "right"), np.searchsorted(last_windows, at + len(anchor)))
        np.add.at(steps, np.clip(last_windows[near] - at, 0, len(anchor)), 1)
        np.add.at(steps, np.clip(ends[near] - at, 0, len(anchor)), -1)
        inside = np.cumsum(steps[:-1]) == 0
        anchor = np.where(inside, anchor, -1)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        number = np.diff(np.append(first, len(anchor)))
        used = anchor[first] >= 0
        found.append((first[used] + at, number[used], hashes[anchor[first[used]]]))
    if not found:
        return Stretches(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64)))
    start, windows, anchor = (np.concatenate(x) for x in zip(*found))
    return Stretches(start, windows, anchor, np.searchsorted(offsets, start, "right") - 1)


def anchor_codes(anchors: np.ndarray, blocks: int) -> np.ndarray:
    """An anchor's block in the upper half, and 32 bits of its hash in the lower."""
    return ((anchors >> np.uint64(32)) % np.uint64(blocks) << np.uint64(32)) | (anchors & np.uint64(0xFFFFFFFF))


def in_earlier_document(words: list[np.ndarray], document: np.ndarray) -> np.ndarray:
    """Which suffixes have a previous factor of full length in a smaller document.

    ``words`` are the suffixes' first bytes as big-endian integers, most
    significant first. Suffixes with an equal prefix are sorted by document,
    so the nearest smaller document stands before a suffix, never after it,
    and the first one of the run is the smallest.
    """
    order = np.lexsort((document, *reversed(words)))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([w[order[1:]] != w[order[:-1]] for w in words], axis=0)
    run_first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    earlier = np.empty(len(order), bool)
    earlier[order] = document[order[run_first]] < document[order]
    return earlier


def prefix_words(data: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The ``length`` bytes from each start, as integers that sort like them."""
    places = list(range(0, length - 7, 8)) + ([length - 8] if length % 8 else [])
    bytes_at = np.lib.stride_tricks.as_strided(data, (max(len(data) - 7, 0), 8), (1, 1))
    return [np.ascontiguousarray(bytes_at[starts + p]).view(">u8")[:, 0].astype(np.uint64) for p in places]


def marked_suffixes(data: np.ndarray, starts: np.ndarray, document: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with one in a smaller document.

    Only equal prefixes have to meet, so the suffixes are dealt by a hash of
    their prefix's ends, and one share after the other is sorted.
    """
    shares = len(starts) // _SORTED_AT_ONCE + 1
    share, size = np.empty(len(starts), np.uint16 if shares < 1 << 16 else np.int64), _SORTED_AT_ONCE
    for part in (slice(at, at + size) for at in range(0, len(starts), size)):
        words = prefix_words(data, starts[part], length)
        share[part] = mixed(words[0] ^ mixed(words[-1])) % np.uint64(shares)
    order = np.argsort(share, kind="stable").astype(np.int32 if len(starts) < 1 << 31 else np.int64)
    marked = np.empty(len(starts), bool)
    for chosen in np.split(order, np.cumsum(np.bincount(share, minlength=shares))[:-1]):
        marked[chosen] = in_earlier_document(prefix_words(data, starts[chosen], length), document[chosen])
    return marked


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Chunk:
    """A chunk's texts in the order of their ids, and the stretches in them."""

    def __init__(self, table: pa.Table, length: int, blocks: int):
        release_unused()
        table = table.filter(pc.is_valid(table["doc_id"])).combine_chunks()
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()
        self.table, self.ids = table, table["doc_id"].to_numpy()
        texts = table["text"].combine_chunks()
        self.data, self.offsets = utf8_rows(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        self.length, self.blocks = length, blocks
        self.all = find_stretches(self.data, self.offsets, length)
        self.codes, self.code_of = np.unique(anchor_codes(self.all.anchor, blocks), return_inverse=True)

    def repeated(self, answers: dict[int, bytes]) -> None:
        """Keep one of each different stretch around an anchor that the blocks
        call repeated (1) or very common (2); windows of the latter stand alone."""
        code = np.zeros(len(self.codes), np.uint8)
        block = (self.codes >> np.uint64(32)).astype(np.int64)
        for b, first, last in _runs(block):
            if b in answers:
                code[first:last] = np.frombuffer(answers[b], np.uint8)
        kind, s = code[self.code_of], self.all
        one, many = np.flatnonzero(kind == 1), np.flatnonzero(kind == 2)
        alone = _spread(s.start[many], s.windows[many])
        start = np.concatenate((s.start[one], alone))
        windows = np.concatenate((s.windows[one], np.ones(len(alone), np.int64)))
        row = np.concatenate((s.row[one], np.repeat(s.row[many], s.windows[many])))
        content = np.empty(len(start), np.uint64)
        for at in range(0, len(start), 1 << 16):
            part = slice(at, at + (1 << 16))
            low, high = int(start[part].min()), int((start[part] + windows[part]).max()) + self.length - 1
            if high - low > 1 << 20:  # far apart: after the first kind come the windows that stand alone
                for i in range(at, min(at + (1 << 16), len(start)), 1 << 10):
                    self._hash(content, start, windows, slice(i, min(i + (1 << 10), at + (1 << 16))))
            else:
                self._hash(content, start, windows, part)
        anchor = np.concatenate((s.anchor[one], content[len(one) :]))
        order = np.lexsort((self.ids[row], windows, content))
        new = np.append(True, (content[order[1:]] != content[order[:-1]]) | (windows[order[1:]] != windows[order[:-1]]))[: len(order)]
        self.start, self.windows, self.row = start, windows, row
        self.first = order[new]  # of each content, the stretch in the smallest document
        self.first_of = np.empty(len(order), np.int64)
        self.first_of[order] = np.cumsum(new) - 1
        self.block = (mixed(anchor[self.first]) % np.uint64(self.blocks)).astype(np.int64)
        by_block = np.argsort(self.block, kind="stable")
        back = np.empty(len(by_block), np.int64)
        back[by_block] = np.arange(len(by_block))
        self.first, self.block, self.first_of = self.first[by_block], self.block[by_block], back[self.first_of]

    def _hash(self, out: np.ndarray, start: np.ndarray, windows: np.ndarray, part: slice) -> None:
        low = int(start[part].min())
        high = int((start[part] + windows[part]).max()) + self.length - 1
        out[part] = span_hashes(self.data[low:high], start[part] - low, start[part] - low + windows[part] + self.length - 1)

    def removed(self, answers: dict[int, bytes]) -> np.ndarray:
        """Which bytes go, given the blocks' marks for the windows sent to them."""
        windows = self.windows[self.first]
        begin = np.append(0, np.cumsum(windows))
        marks = np.zeros(begin[-1], bool)
        for b, first, last in _runs(self.block):
            n = begin[last] - begin[first]
            marks[begin[first] : begin[last]] = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=n)
        gone = np.zeros(len(self.data) + 1, bool)
        later = self.ids[self.row] > self.ids[self.row[self.first]][self.first_of]
        marks_of = begin[:-1][self.first_of]
        for part in (slice(at, at + (1 << 15)) for at in range(0, len(self.start), 1 << 15)):
            number = self.windows[part]
            gone[_spread(self.start[part], number)] = np.repeat(later[part], number) | marks[_spread(marks_of[part], number)]
        span, covered = 1, gone[:-1]
        while span < self.length:  # a window removes the bytes after its start as well
            step = min(span, self.length - span)
            covered = covered.copy()
            covered[step:] |= covered[:-step].copy()
            span += step
        return covered


def _runs(sorted_values: np.ndarray) -> list[tuple[int, int, int]]:
    """(value, first, last) of each run of equal values."""
    if not len(sorted_values):
        return []
    first = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return list(zip(sorted_values[first].tolist(), first.tolist(), np.append(first[1:], len(sorted_values)).tolist()))


def _messages(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = [field.split()[0] for field in _MESSAGE.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, with_text: bool = True, chunk_bytes: int = 4 << 20, common: int = 10_000
) -> DataFrame:
    """Cut from each text what a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, unless left out, ``kept``: the remaining bytes as
    text, without characters that a cut has split, and ``row``: the given row
    as a struct, without its text. Matches are judged on the given texts and
    never span two documents.

    ``doc_id`` must be an integer. NULL and empty texts keep nothing. Rows with
    equal ids do not count as earlier than each other, so repeated rows stay.
    Rows with a NULL id are returned whole and match nothing. An empty table
    gives no rows.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, total // chunk_bytes)
    blocks = chunks

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """Step 1, chunk: the codes of its anchors and in how many rows each occurs."""
        chunk = Chunk(table, length, blocks)
        order = np.lexsort((chunk.all.row, chunk.code_of))
        code, row = chunk.code_of[order], chunk.all.row[order]
        other_row = np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))[: len(code)]
        rows = np.minimum(np.bincount(code[other_row], minlength=len(chunk.codes)), 65535).astype(np.uint16)
        low = chunk.codes.astype(np.uint32)
        return _messages([
            (key[0].as_py(), b, 1, low[i:j].tobytes(), rows[i:j].tobytes(), None)
            for b, i, j in _runs((chunk.codes >> np.uint64(32)).astype(np.int64))
        ])

    def count(key: tuple, table: pa.Table) -> pa.Table:
        """Step 1, block: 0 for an anchor of one document, 1 for a repeated one, 2 for a very common one."""
        bodies = [np.frombuffer(x.as_py(), np.uint32) for x in table["body"]]
        values, which = np.unique(np.concatenate(bodies), return_inverse=True)
        rows = np.bincount(which, np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table["extra"]]), len(values))
        answer = ((rows > 1).astype(np.uint8) + (rows > common))[which]
        ends = np.cumsum([len(b) for b in bodies])
        return _messages([
            (c.as_py(), key[0].as_py(), 1, answer[end - len(b) : end].tobytes(), None, None)
            for c, b, end in zip(table["chunk"], bodies, ends)
        ])

    def answers(table: pa.Table, part: int) -> dict[int, bytes]:
        own = table.filter(pc.equal(table["part"], part))
        return dict(zip(own["block"].to_pylist(), own["body"].to_pylist()))

    def send(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        """Step 2, chunk: the different stretches around repeated anchors."""
        if not texts.num_rows:
            return _messages([])
        chunk = Chunk(texts, length, blocks)
        chunk.repeated(answers(found, 1))
        start, windows, ids = chunk.start[chunk.first], chunk.windows[chunk.first], chunk.ids[chunk.row[chunk.first]]
        return _messages([
            (key[0].as_py(), b, 2, chunk.data[_spread(start[i:j], windows[i:j] + length - 1)].tobytes(),
             windows[i:j].astype(np.uint32).tobytes(), ids[i:j].astype(np.int64).tobytes())
            for b, i, j in _runs(chunk.block)
        ])

    def match(key: tuple, table: pa.Table) -> pa.Table:
        """Step 2, block: sort the suffixes and mark those with an earlier match."""
        release_unused()
        bodies = [x.as_py() for x in table["body"]]
        windows = [np.frombuffer(x.as_py(), np.uint32).astype(np.int64) for x in table["extra"]]
        ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["ids"]])
        every = np.concatenate(windows)
        size = every + length - 1
        starts = _spread(np.cumsum(size) - size, every)
        earlier = marked_suffixes(np.frombuffer(b"".join(bodies), np.uint8), starts, np.repeat(ids, every), length)
        ends = np.cumsum([w.sum() for w in windows])
        return _messages([
            (c.as_py(), key[0].as_py(), 2, np.packbits(earlier[end - w.sum() : end]).tobytes(), None, None)
            for c, w, end in zip(table["chunk"], windows, ends)
        ])

    def cut(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        """Step 3: the kept bytes of each text."""
        nameless = texts.filter(pc.is_null(texts["doc_id"])).combine_chunks()
        data, offsets = utf8_rows(pa.concat_arrays(nameless["text"].chunks) if nameless.num_rows else pa.array([], pa.string()))
        parts = [(nameless, data, offsets, np.zeros(len(data), bool))]
        if texts.num_rows > nameless.num_rows:
            chunk = Chunk(texts, length, blocks)
            chunk.repeated(answers(found, 1))
            parts.append((chunk.table, chunk.data, chunk.offsets, chunk.removed(answers(found, 2))))
        results = []
        for rows, data, offsets, gone in parts:
            begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
            heads = offsets[:-1][offsets[:-1] < len(gone)]
            begins[heads] |= gone[heads]
            columns = [[] for _ in kinds]
            for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                n = int(np.count_nonzero(gone[i:j]))
                kept = (data[i:j][~gone[i:j]] if n else data[i:j]).tobytes()
                spans = int(np.count_nonzero(begins[i:j])) if n else 0
                row = (j - i, n, spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None)
                for column, value in zip(columns, row):
                    column.append(value)
            columns = [pa.array(c, k) for c, k in zip(columns, kinds)]
            results.append(pa.table([rows["doc_id"], *columns, *([rows["row"]] if with_text else [])], names=names))
        return pa.concat_tables(results)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept", "row"] * with_text
    kinds = [pa.int64()] * 3 + [pa.string()] * (1 + with_text)
    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    schema = StructType([StructField(n, StringType() if n in ("kept_sha256", "kept") else LongType()) for n in names if n != "row"])
    if with_text:
        schema.add("row", docs.select(rest.alias("row")).schema["row"].dataType)
    chunk_of = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks))
    dealt = docs.select(chunk_of.alias("chunk"), F.col("doc_id").cast("long"), "text", *([rest.alias("row")] if with_text else []))
    repeated = dealt.groupBy("chunk").applyInArrow(ask, _MESSAGE).groupBy("block").applyInArrow(count, _MESSAGE)
    sent = dealt.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(send, _MESSAGE)
    matched = sent.groupBy("block").applyInArrow(match, _MESSAGE)
    return dealt.groupBy("chunk").cogroup(repeated.union(matched).groupBy("chunk")).applyInArrow(cut, schema)
