"""Encoding texts with a tokenizer file, each distinct word once.

A byte-pair tokenizer looks at one pre-token at a time, and no pre-token of
the supported files crosses the boundary between a visible character and a
following space. So a text's ids are the ids of its words in a row, and the
ids of words seen before come from a table kept between batches. Texts with
uncommon white space or what may be a special token, and other kinds of
tokenizer, are encoded whole.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.memory import kept

# White space other than blank, tab and line ends, as any library counts it.
_UNCOMMON_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
_IS_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))
_UNEVEN_CASE = re.compile("[\u0130\u03a3]")  # lower case depends on the library or the neighbours
# A word of Latin letters, with the blank before it: always a single pre-token.
_LATIN_WORD = re.compile("[ A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f][A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]*")
_PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe may belong to the letters after it


class _Words(dict):
    """The ids of words, as bytes. A word is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


def words_with_space(data: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 texts start that stand in a row, each text at one of ``heads``.

    A blank goes with the word after it. Other white space stands alone, the
    last character of a run before a word apart.
    """
    space, head = _IS_SPACE[data], np.zeros(len(data) + 1, bool)
    head[heads] = True
    after_space = np.append(False, space[:-1])
    before_word = np.append(~space[1:], False) & ~head[1:]
    after_blank = np.append(False, data[:-1] == 32)
    return np.flatnonzero(head[:-1] | np.where(space, ~after_space | before_word, after_space & ~after_blank))


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    The ids are those of the tokenizers library without added special tokens.
    So a text that spells out a special token gets that token's id; replace such
    strings first where texts are not trusted.
    Known words are kept in two tables of up to ``max_words`` each (about 200
    bytes a word); when the newer one is full, it replaces the older one.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_words = max_words
        self.known, self.older = _Words(self._encode_word), {}
        rules = json.loads(tokenizer_json)
        self.special = [t["content"] for t in rules["added_tokens"] if t["special"]]
        self.split = self._splitter(rules) if self.special else None
        self.lower = self.split is str.split and "Lowercase" in {n["type"] for n in rules["normalizer"]["normalizers"]}
        self.tokenize = self.tokenizer.model.tokenize
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        # How the vocabulary spells the characters of a Latin word.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(32, 0x250)) if _LATIN_WORD.fullmatch(c)}

        self.openings = {s[:2].lower() if self.lower else s[:2] for s in self.special}

    @staticmethod
    def _splitter(rules: dict):
        before = rules.get("pre_tokenizer") or {}
        if rules["model"]["type"] != "BPE" or rules.get("post_processor") and rules["post_processor"]["type"] != "ByteLevel":
            return None
        if before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"] and not rules["normalizer"]:
            return words_with_space
        steps = before.get("pretokenizers", [])
        if steps and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
            kinds = {n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])}
            if kinds <= {"NFC", "Replace", "Lowercase"}:
                return str.split
        return None

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_word(self, word: str) -> bytes:
        if word in self.older:
            return self.older[word]
        if _LATIN_WORD.fullmatch(word):  # the tokenizer's model alone will do
            return b"".join([self.as_bytes[token.id] for token in self.tokenize(word.translate(self.spelling))])
        # Punctuation that ends a word after a letter or digit is a pre-token of its own.
        stem = word.rstrip(_PUNCTUATION)
        if stem != word and stem and stem[-1].isalnum():
            return self.known[stem] + self.known[word[len(stem) :]]
        return self._whole([word])[0]

    def _by_distinct_words(self, texts: list[str]) -> list[bytes]:
        """The ids of texts whose words keep their white space. Each distinct word is looked up once."""
        rows = [t.encode() for t in texts]
        data, heads = np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])
        starts = words_with_space(data, heads[:-1])
        buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
        # Through NumPy, since to_pylist() takes several times as long.
        distinct = pa.array(map(self.known.__getitem__, words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        begins = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct) + 1] // 4
        word = words.indices.to_numpy()
        n = np.diff(begins)[word]
        ends = np.cumsum(np.append(0, n), dtype=np.int64)
        known = np.frombuffer(distinct.buffers()[2] or b"", "<u4", count=begins[-1])
        ids = known[np.arange(ends[-1]) + np.repeat(begins[word] - ends[:-1], n)].tobytes()
        cuts = (ends[np.searchsorted(starts, heads)] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for NULL and empty texts."""
        texts = [t or "" for t in texts]
        if not self.split:
            return self._whole(texts)
        plain = [t.lower() for t in texts] if self.lower else texts
        whole = [
            i for i, t in enumerate(texts)
            if _UNCOMMON_SPACE.search(t) or self.lower and _UNEVEN_CASE.search(t) or any(o in plain[i] for o in self.openings)
        ]
        apart = dict(zip(whole, self._whole([texts[i] for i in whole]))) if whole else {}
        if len(self.known) > self.max_words:
            self.known, self.older = _Words(self._encode_word), self.known
        if self.split is words_with_space:
            found = (ids for run in text_runs(["" if i in apart else t for i, t in enumerate(plain)]) for ids in self._by_distinct_words(run))
            return [apart.get(i, ids) for i, ids in enumerate(found)]
        ids_of = self.known.__getitem__
        return [apart[i] if i in apart else b"".join(map(ids_of, self.split(t))) for i, t in enumerate(plain)]


def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker process's own encoder for a tokenizer file's content."""
    if tokenizer_json not in kept:
        kept.clear()
        kept[tokenizer_json] = WordEncoder(tokenizer_json)
    return kept[tokenizer_json]


def text_runs(texts: list[str | None], size: int = 2_000_000):
    """Consecutive slices of ``texts`` of about ``size`` characters."""
    first = length = 0
    for i, text in enumerate(texts):
        length += len(text or "")
        if length >= size:
            yield texts[first : i + 1]
            first, length = i + 1, 0
    if first < len(texts):
        yield texts[first:]
