"""Benchmark questions in training documents, also with other numbers or names.

Texts are read as templates: numbers, units after a number, and names become
typed placeholders. Windows of five template words are joined between the
documents and the benchmark. Where windows line up, what fills the slots is
compared. Unchanged windows always count. A copied question may use other
values, and equal numbers may have become different ones, since they can
measure different things. A name stands for one person or place: where a copy
keeps it, windows that replace it do not count.

A capital at the start of a sentence does not tell a name from another word.
Windows with such a word are read both ways, and either reading may match.

Items without a window, being short or almost all numbers, are compared by
their whole word sequence, values included.

Most documents share no window with the benchmark. A bitmap of fixed size,
whatever the benchmark's, tells that without a shuffle; the join then
decides on the hashes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.text import mixed, row_runs, span_hashes, utf8_rows, word_bounds

WINDOW = 5
FILTER_BITS = 24

# Words that measure a number before them.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces "
    "pound pounds ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days "
    "week weeks month months year years percent degree degrees dollar dollars cent cents euro euros meter meters metre metres "
    "kilometer kilometers kilometre kilometres mph kmh hz watt watts volt volts joule joules"
).split()

# Neighbours such as "twenty-five" are one number.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()

_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DIGIT, _IN_WORD, _SENTENCE_END, _POINT, _JOINT = (np.zeros(256, bool) for _ in range(5))
_DIGIT[48:58] = _IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_SENTENCE_END[[ord(c) for c in ".!?:\n\""]] = True
_POINT[[ord(c) for c in ".,"]] = True
_JOINT[[ord(c) for c in " -"]] = True


_CAPITAL = np.array([chr(c).isupper() for c in range(1 << 16)])


def _word_hashes(words: list[str]) -> np.ndarray:
    ends = np.cumsum([len(w) for w in words])
    return span_hashes(np.frombuffer("".join(words).encode(), np.uint8), ends - [len(w) for w in words], ends)


_UNIT_HASHES, _NUMBER_HASHES = _word_hashes(UNITS), _word_hashes(NUMBER_WORDS)


def _capitals(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the UTF-8 characters that start at these bytes are capitals, and where the next ones start."""
    lead = data[at].astype(np.int32)
    letter, after = lead.copy(), at + 1
    wide = np.flatnonzero(lead >= 0xC0)
    if len(wide):
        size = 2 + (lead[wide] >= 0xE0) + (lead[wide] >= 0xF0)
        second, third = (data[np.minimum(at[wide] + k, len(data) - 1)].astype(np.int32) & 63 for k in (1, 2))
        two, three = (lead[wide] & 31) << 6 | second, (lead[wide] & 15) << 12 | second << 6 | third
        letter[wide] = np.select([size == 2, size == 3], [two, three], 0)
        after[wide] = at[wide] + size
    return _CAPITAL[letter], after


def template_windows(
    data: np.ndarray, offsets: np.ndarray, bitmap: np.ndarray | None = None, lengths: list[int] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each reading of a window that has two fixed words or more and that the
    bitmap may hold: its row, its hash, the hash of the window's first reading,
    the number of its first word in the row, and for each of its words what
    fills the slot: a negative number for a name, a positive one for another
    value, and 0 for a fixed word.

    Also of each sequence of as many words as ``lengths`` names. Without
    ``lengths``, each row that has no window gives its whole sequence, with
    minus its length as the place."""
    member = _IN_WORD[data]
    if len(data) > 2:  # the point in 3.14 and the comma in 1,000
        member[1:-1] |= _POINT[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    starts, ends = word_bounds(member, offsets)
    nothing = (*(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64)), np.zeros((0, WINDOW), np.int64))
    if not len(starts):
        return nothing
    lower = _LOWER[data]
    words = span_hashes(lower, starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    spelled = np.isin(words, _NUMBER_HASHES)
    close = (row[1:] == row[:-1]) & (starts[1:] == ends[:-1] + 1)
    joined = np.flatnonzero(spelled[1:] & spelled[:-1] & close & _JOINT[data[ends[:-1]]]) if spelled.any() else []
    if len(joined):
        ends = np.delete(ends, joined)
        starts, row, spelled = (np.delete(x, joined + 1) for x in (starts, row, spelled))
        words = span_hashes(lower, starts, ends)
    new_row = np.append(True, row[1:] != row[:-1])

    number = _DIGIT[data[starts]] | spelled
    unit = np.append(False, number[:-1]) & ~new_row & np.isin(words, _UNIT_HASHES)
    stops = np.append(0, np.cumsum(_SENTENCE_END[data]))
    opening = new_row | np.append(True, stops[starts[1:]] > stops[ends[:-1]])
    capital, second = _capitals(data, starts)
    capital &= (second < ends) & ~_capitals(data, np.minimum(second, len(data) - 1))[0] & ~number & ~unit

    def held(hashes: np.ndarray) -> np.ndarray:
        if bitmap is None:
            return np.ones(len(hashes), bool)
        bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)

    n = max(len(words) - WINDOW + 1, 0)
    first = np.maximum.accumulate(np.where(new_row, np.arange(len(row)), 0))
    value = (words >> np.uint64(1)).view(np.int64)
    twice = np.convolve(capital & opening, np.ones(WINDOW, np.int8), "valid")[:n] > 0
    found, origin = [], None
    for name, read in ((capital & ~opening, True), (capital, twice)):
        slot = number | unit | name
        code = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words)
        hashes, fixed = np.zeros(n, np.uint64), np.zeros(n, np.int8)
        for k in range(WINDOW):
            hashes = mixed(hashes + code[k : k + n])
            fixed += ~slot[k : k + n]
        origin = hashes if origin is None else origin
        used = np.flatnonzero((row[:n] == row[WINDOW - 1 :]) & (fixed >= 2) & read)
        used = used[held(hashes[used])]
        filling = np.where(slot, np.where(name, ~value, value), 0)
        found.append((row[used], hashes[used], origin[used], used - first[used], filling[used[:, None] + np.arange(WINDOW)]))
    if lengths is None:
        start = np.flatnonzero(new_row)
        length = np.diff(np.append(start, len(row)))
        bare = ~np.isin(row[start], found[0][0])
        sequences = [(start[bare], length[bare], -length[bare])]
    else:
        starts_of = [(np.flatnonzero(row[: len(row) - k + 1] == row[k - 1 :]), k) for k in lengths if k <= len(row)]
        sequences = [(start, k, start - first[start]) for start, k in starts_of]
    for start, length, place in sequences:
        whole = span_hashes(words, start, start + length)
        used = held(whole)
        found.append((row[start[used]], whole[used], whole[used], place[used], np.zeros((int(used.sum()), WINDOW), np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _windows(rows: DataFrame, key: str, bitmap: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """(key, window, origin, place, fillings) of the texts' windows that the bitmap may hold."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch.column(1))
            for first, last in row_runs(offsets):
                text, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                row, window, origin, place, fillings = template_windows(text, bounds, bitmap, lengths)
                for at in range(0, len(row), 1 << 20):
                    part = slice(at, at + (1 << 20))
                    columns = [batch.column(0).take(pa.array(row[part] + first))]
                    columns += [pa.array(x[part].view(np.int64)) for x in (window, origin, place)]
                    values = fillings[part].ravel()
                    columns.append(pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, WINDOW, np.int32)), pa.array(values)))
                    yield pa.RecordBatch.from_arrays(columns, [key, "window", "origin", "place", "fillings"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").where(F.col(key).isNotNull()).mapInArrow(find, f"{key} {kind}, window long, origin long, place long, fillings array<long>")


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold at least ``similarity`` of an item's template windows.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``similarity`` (share of the
    item's windows found) and ``reworded`` (whether some slot holds another
    value than in the benchmark).

    An item of a few words is found wherever they stand in a row. Texts that
    are NULL or without a word match nothing, nor do rows with a NULL id. Rows that share an id count as one document or item.
    Empty tables give no rows. Other columns are not read.
    """
    items = stored(_windows(benchmark, "item_id").distinct())
    byte = F.shiftrightunsigned("window", 64 - FILTER_BITS + 3)
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS).bitwiseAND(F.lit(7)).cast("int")
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for r in items.groupBy(byte.alias("byte")).agg(F.bit_or(F.expr("1").cast("int") * F.pow(F.lit(2), bit).cast("int")).alias("bits")).toLocalIterator():
        bitmap[r["byte"]] = r["bits"]

    lengths = [-r["place"] for r in items.where("place < 0").select("place").distinct().collect()]
    sizes = items.groupBy("item_id").agg(F.countDistinct("origin").alias("windows"))
    items = items.withColumnsRenamed({"place": "item_place", "fillings": "item_fillings"})
    found = _windows(docs, "doc_id", bitmap, lengths).drop("origin").join(items, "window")
    kept = F.zip_with("item_fillings", "fillings", lambda a, b: F.when((a < 0) & (a == b), a))
    replaced = F.zip_with("item_fillings", "fillings", lambda a, b: F.when((a < 0) & (a != b), a))
    changed = (F.col("item_fillings") != F.col("fillings")).alias("changed")
    # One row for each place where an item's words line up with the document's.
    aligned = found.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.array_compact(kept)))).alias("kept"),
        F.collect_set(F.struct("origin", changed, F.array_compact(replaced).alias("replaced"))).alias("found"),
    )
    matched = aligned.select("doc_id", "item_id", "kept", F.inline("found"))
    counts = (~F.arrays_overlap("replaced", "kept")).cast("int")
    matched = matched.groupBy("doc_id", "item_id", "origin").agg(F.min("changed").alias("changed"), F.max(counts).alias("counts"))
    shares = matched.groupBy("doc_id", "item_id").agg(F.sum("counts").alias("n"), F.max("changed").alias("reworded")).join(sizes, "item_id")
    shares = shares.select("doc_id", "item_id", (F.col("n") / F.col("windows")).alias("similarity"), "reworded")
    return shares.where(F.col("similarity") >= similarity)
