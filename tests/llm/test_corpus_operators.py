"""The corpus operators against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import jobs
from marketlake.llm.encoding import WordEncoder
from marketlake.llm.hilbert_shards import hilbert_index, hilbert_shards, write_hilbert_files
from marketlake.llm.language_cnn import fit_language_network, predict_language, spread_windows, train_network
from marketlake.llm.nearest_vectors import nearest_vectors
from marketlake.llm.packing import best_fit_plan, pack_documents
from marketlake.llm.sampling import balanced_sample, fit_on_sample, hash_place, share_for, uniform_sample
from marketlake.llm.simhash import fingerprint, simhash_groups
from marketlake.llm.suffix_dedup import marked_suffixes, remove_repeated_passages
from marketlake.llm.template_leaks import find_benchmark_leaks
from marketlake.llm.token_files import ids_crc32, read_token_ids, write_token_ids
from marketlake.llm.toxicity import fit_toxicity, score_toxicity
from marketlake.llm.url_rules import judge_urls


def encoded(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [{}, {"chunk_bytes": 20_000, "common": 3}])
def test_passages_of_earlier_documents_are_cut(odd_docs, no_docs, limits):
    docs = sorted({(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None}, key=lambda d: d[0])
    seen, expected = set(), {}
    for doc_id, text in docs:
        raw = (text or "").encode()
        windows = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        expected[doc_id] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = remove_repeated_passages(odd_docs, **limits).collect()
    assert len(found) == odd_docs.count()
    assert expected[53][1] > 0
    for r in found:
        if r.doc_id is None:
            assert r.n_removed == 0 and r.row.source is None
        else:
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id]
    assert remove_repeated_passages(no_docs).count() == 0


def test_simhash_groups_equal_all_pairs(odd_docs, no_docs, prose, spark):
    near = [(100 + i, prose(400, 1) + f" {i}", None, None, None) for i in range(30)]
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(near, odd_docs.drop("shard", "row").schema))
    rows = [(r.doc_id, fingerprint(r.text, 3)) for r in docs.collect()]
    group = {code: i for i, code in enumerate(sorted({c for _, c in rows}))}
    for _ in group:
        for a in group:
            for b in group:
                if bin(a ^ b).count("1") <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = defaultdict(list)
    for doc_id, code in rows:
        smallest[group[code]].append(doc_id)
    expected = Counter((d, f"{c:016x}", min((x for x in smallest[group[c]] if x is not None), default=None)) for d, c in rows)
    assert Counter(map(tuple, simhash_groups(docs).collect())) == expected
    assert simhash_groups(no_docs).count() == 0


def test_curve_visits_neighbours_and_shards_are_equal(spark, odd_docs, no_docs, tmp_path):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).alias(f"x{i}") for i in range(3)])
    path = [tuple(r) for r in cells.withColumn("h", hilbert_index([F.col(f"x{i}") for i in range(3)], 3)).orderBy("h").collect()]
    assert [p[3] for p in path] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[:3], q[:3])) == 1 for p, q in zip(path, path[1:]))
    dims = ["source", "lang", "n_chars"]
    dealt = hilbert_shards(odd_docs, dims, shards=7, group_rows=3).collect()
    slots = defaultdict(list)
    for r in dealt:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(dealt) == odd_docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {(r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in odd_docs.collect()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in dealt} == texts
    assert hilbert_shards(no_docs, dims).count() == 0
    write_hilbert_files(odd_docs, str(tmp_path / "files"), dims, shards=4)
    assert spark.read.parquet(str(tmp_path / "files")).count() == odd_docs.count()


def test_best_fit_plan_equals_one_piece_at_a_time():
    lengths = np.random.default_rng(1).integers(1, 65, 500)
    gaps = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [(g, i) for i, g in enumerate(gaps) if g >= n]
        if fits:
            gaps[min(fits)[1]] -= n
        else:
            gaps.append(64 - n)
    plan = best_fit_plan({int(k): int(v) for k, v in Counter(lengths.tolist()).items()}, 64)
    placed = defaultdict(int)
    ends = {}
    for length, rank, first, _ in plan[np.lexsort((plan[:, 1], plan[:, 0]))][::-1].tolist():
        for i in range(ends.get(length, Counter(lengths.tolist())[length]) - rank):
            placed[first + i] += length
        ends[length] = rank
    assert sorted(64 - v for v in placed.values()) == sorted(gaps)


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs):
    tokenizer = jobs.tokenizer("word_bpe_49k.json")
    pieces = pack_documents(odd_docs, tokenizer, capacity=512, end_id=1).collect()
    whole = Counter((r.doc_id, tuple(encoded("word_bpe_49k.json", r.text) + [1])) for r in odd_docs.dropDuplicates(["doc_id"]).collect())
    rows = {(r.doc_id, r.start): r.ids for r in pieces}
    texts = defaultdict(list)
    for (doc_id, start), ids in sorted(rows.items(), key=lambda x: (x[0][0] is not None, x[0])):
        assert len(texts[doc_id]) == start
        texts[doc_id] += ids
    assert Counter((d, tuple(t)) for d, t in texts.items()) == whole
    places = defaultdict(list)
    for r in pieces:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        places[r.sequence_id] += range(r.offset, r.offset + r.length)
    assert all(sorted(p) == list(range(len(p))) and len(p) <= 512 for p in places.values())
    assert pack_documents(no_docs, tokenizer).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    tokenizer = jobs.tokenizer("byte_bpe_50k.json")
    write_token_ids(odd_docs, str(tmp_path / "ids"), tokenizer, end_id=2)
    found = read_token_ids(spark, str(tmp_path / "ids")).withColumn("crc", ids_crc32("ids")).orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    start = 0
    for r, source in zip(found, rows, strict=True):
        ids = encoded("byte_bpe_50k.json", source.text) + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (source.doc_id, start, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_ids(no_docs, str(tmp_path / "none"), tokenizer, end_id=2)


def test_leaks_are_found_with_other_values(spark, prose, odd_docs, no_docs):
    # Invented questions.
    item = "A train with Alice leaves at 9 and covers 120 miles in 3 hours before Alice walks 2 km to the old town hall"
    other = item.replace("Alice", "Boris").replace("120", "75")
    torn = item.replace("Alice", "Boris", 1)
    benchmark = spark.createDataFrame([(1, item), (2, prose(40, 99)), (3, None), (4, "too short"), (None, item)], "item_id long, text string")
    texts = [item, prose(30, 1) + ". " + other + ". " + prose(50, 2), torn, prose(90, 5), prose(40, 99)[:100], prose(40, 99)]
    docs = spark.createDataFrame([(900 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.reworded) for r in find_benchmark_leaks(docs, benchmark).collect()}
    assert found == {(900, 1, False), (901, 1, True), (905, 2, False)}
    assert find_benchmark_leaks(odd_docs, benchmark).count() == 0
    assert find_benchmark_leaks(no_docs, benchmark).count() == find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_after_uneven_edits(spark, prose):
    # Invented questions.
    long = f"{prose(20, 11)} Alice {prose(20, 12)} Alice {prose(10, 13)} 5 {prose(4, 14)} 5 {prose(3, 15)}"
    short = "a farmer sells 5 boxes of plums and 5 boxes of pears at the market and then drives back home"
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    texts = [long.replace("Alice", "Boris", 1), long.replace(" 5 ", " 8 ", 1), short.replace("5", "7", 1).replace("5", "9")]
    docs = spark.createDataFrame([(i, f"{prose(30, i)} {t} {prose(30, 9 + i)}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.reworded) for r in find_benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 1, True), (1, 1, True), (2, 2, True)}


@pytest.mark.parametrize(
    "item, values",
    [
        ("Maria has 5 red apples in a basket. Maria buys 3 more at the shop. Maria eats 2 of them. How many are left?", {"Maria": "Peter"}),
        ("We know that Élodie walks to the lake and Élodie swims there until Élodie is tired and cold", {"Élodie": "Ángel"}),
        ("a baker fills three trays with buns and then sells seven of them before lunch", {"three": "twenty-five", "seven": "12"}),
    ],
)
def test_leaks_are_found_with_other_names_and_spelled_numbers(spark, prose, item, values):
    # Invented questions.
    copy = item
    for old, new in values.items():
        copy = copy.replace(old, new)
    texts = [f"{prose(30, 1)}. {copy} {prose(30, 2)}", f"{prose(30, 3)}. {item} {prose(30, 4)}", prose(90, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.reworded) for r in found} == {(0, True), (1, False)}


def test_leaks_of_items_without_windows(spark, prose):
    # Invented questions.
    items = [(1, "Name the capital"), (2, "3 5 8 13 21 34 and 55"), (3, "is 12 34 56 78 90")]
    texts = [f"{prose(9, 1)} name the capital {prose(9, 2)}", f"{prose(9, 3)}: 3 5 8 13 21 34 and 55", "is 12 34 56 78 91", "name the capital"[:8]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1.0, False), (1, 2, 1.0, False)}


def test_nearest_vectors_reach_the_wanted_recall(spark):
    random = np.random.default_rng(2)
    vectors = np.concatenate([random.normal(size=(1500, 16)) + 2 * random.normal(size=(1, 16)), np.ones((300, 16))])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5001, [0.0] * 16, "x"), (5002, [float("nan")] * 16, "x"), (5003, [1.0], "x"), (None, [1.0] * 16, "x"), (5004, [None] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for r in nearest_vectors(table, "vec_id % 25 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    units, right = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 1800, 25):
        nearness = np.round(units @ units[query], 12)
        nearness[query] = -2
        right += len({v for v, _ in found[query]} & set(np.lexsort((np.arange(1800), -nearness))[:5].tolist()))
        assert len(found[query]) == 5 and all(abs(s - nearness[v]) < 1e-9 for v, s in found[query])
    assert right >= 0.9 * 5 * 72
    assert nearest_vectors(table.limit(0), "true").count() == 0


def test_longest_url_rule_wins(spark):
    expected = {
        "http://a.example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/x#y": ("b.net", "/fr/x", "net/fr/", "block"),
        "http://b.net/FR/x": ("b.net", "/FR/x", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(expected)], "page_id long, url string, host string")
    judged = judge_urls(pages, jobs.SITE_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in judged] == list(expected.values())
    assert judge_urls(pages, {}).where("rule is not null").count() == 0
    assert judge_urls(pages.limit(0), jobs.SITE_RULES).count() == 0


def test_languages_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    docs = jobs.read(spark, f"{data_root}/sf0.01", "documents")
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    network = fit_language_network(odd_docs, odd_docs.selectExpr("doc_id", "lang AS label"), per_language=5)
    odd = predict_language(odd_docs, network)
    assert odd.columns == odd_docs.columns + ["language"] and odd.count() == odd_docs.count()
    assert {r.doc_id for r in odd.where("language.lang = 'und'").collect()} == {50, 51, 55}
    assert predict_language(no_docs, None).count() == 0


def test_training_windows_come_from_whole_texts():
    row = np.repeat([0, 1, 3, 4], [3, 100, 4, 5])
    used = spread_windows(row, 4)
    assert np.bincount(row[used]).tolist() == [3, 4, 0, 4, 4]
    assert (np.flatnonzero(used[3:103]) // 25).tolist() == [0, 1, 2, 3]
    # Made-up texts that open alike and differ only further on.
    texts = ["x" * 1024 + letter * 3072 for letter in "ab" * 100]
    network = train_network(texts, ["a", "b"] * 100)
    ends = np.frombuffer(b"a" * 256 + b"b" * 256, np.uint8).reshape(2, 256)
    assert network.logits(ends, network.pair_table()).argmax(axis=1).tolist() == [0, 1]


def test_toxicity_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    labels = jobs.read(spark, f"{data_root}/sf0.1", "labels")
    found = jobs.toxicity_scores(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").toPandas()
    rank, toxic = found["score"].rank(), found["toxic"] == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.9 and found["toxic"][found["predicted"] == 1].mean() > 0.9
    model = fit_toxicity(odd_docs, odd_docs.selectExpr("doc_id", "doc_id % 2 AS label"))
    assert score_toxicity(odd_docs, model).where("toxicity between 0 and 1").count() == odd_docs.count()
    assert fit_toxicity(no_docs, no_docs.selectExpr("doc_id", "1 AS label")) is None
    assert score_toxicity(no_docs, None).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_docs, data_root):
    import corpus_pipeline

    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept)
    ids = {r.doc_id for r in docs.collect()}
    assert set(range(40)) - {5} <= ids and not ids & {50, 51, 53, 55}


def test_unlabelled_documents_stay_in_the_pipeline(spark, odd_docs):
    import corpus_pipeline

    readable = {r.doc_id for r in odd_docs.collect()} - {50, 51, 55}
    for label in (None, "und"):
        docs = odd_docs.withColumn("lang", F.lit(label).cast("string"))
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == readable


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spelled_out_special_tokens_get_their_id(name):
    # Made-up texts that spell out the tokenizers' special tokens.
    texts = ["a <|endoftext|> b", "x<|endoftext|>y.", "<|ENDOFTEXT|> A", "<|startoftext|>", "a < | b", None, "<|"]
    found = WordEncoder(jobs.tokenizer(name)).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [encoded(name, t) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_get_the_ids_of_whole_texts(name):
    # Made-up texts of letters, marks, digits and white space in any order.
    source, signs = random.Random(5), " \n\t'.,;*_-aAb\u00e9\u00df\u0152\u00c4IJ12\u00b2\u00bd\u00aa\u00b5\u0301\u0133\u01c6\u6f22\u0434\u03a3s't"
    texts = ["".join(source.choices(signs, k=source.randrange(60))) for _ in range(5000)]
    rules = jobs.tokenizer(name)
    plain = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(rules).encode_batch(texts, add_special_tokens=False)]
    words = WordEncoder(rules, max_words=2000)  # few, so that known words are moved and dropped
    assert [ids for i in range(0, 5000, 100) for ids in words.encode(texts[i : i + 100])] == plain


def test_samples_rank_few_more_rows_than_wanted(spark):
    labelled = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 100 = 0, 'rare', 'common') AS label").repartition(40)
    near = labelled.where(hash_place(F.col("doc_id")) <= share_for(500, 40_000))
    assert 500 <= near.count() <= 700
    assert uniform_sample(labelled, 500).count() == 500
    assert Counter(r.label for r in balanced_sample(labelled, 300, 10_000).collect()) == {"rare": 300, "common": 300}
    assert uniform_sample(labelled.limit(0), 5).count() == balanced_sample(labelled.limit(0), 5, 5).count() == 0


def test_each_distinct_word_of_a_batch_is_looked_up_once():
    looked_up = Counter()

    class Known(dict):
        def __getitem__(self, word):
            looked_up[word] += 1
            return encoder.tokenizer.encode(word, add_special_tokens=False).ids[0].to_bytes(4, "little")

    encoder = WordEncoder(jobs.tokenizer("byte_bpe_50k.json"))
    encoder.known = Known()
    encoder.encode(["the \n and  the and\n", None, "", "and the \n the"] * 50)
    assert set(looked_up) == {"the", " \n", " and", " ", " the", "and", "\n"} and set(looked_up.values()) == {1}


def test_suffixes_sorted_in_shares_are_marked_as_by_brute_force(monkeypatch):
    monkeypatch.setattr("marketlake.llm.suffix_dedup._SORTED_AT_ONCE", 64)
    data = np.frombuffer("".join(random.Random(3).choices("ab", k=3000)).encode(), np.uint8)
    starts = np.arange(len(data) - 9)
    document = starts // 100
    least = {}
    for start in starts[::-1]:
        least[data[start : start + 10].tobytes()] = document[start]
    expected = [least[data[s : s + 10].tobytes()] < document[s] for s in starts]
    assert marked_suffixes(data, starts, document, 10).tolist() == expected


def test_a_step_gives_back_memory_that_earlier_ones_freed(spark, odd_docs):
    """Each worker first frees 200 MB in small blocks, below one that stays. They are gone when a model is fitted there."""

    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def leave(batches):
        for batch in batches:
            blocks = [bytes([1]) * 60_000 for _ in range(3500)]
            last = blocks.pop()
            del blocks
            sys.left_by_test = last, resident()
            time.sleep(0.2)
            yield batch

    def fit(texts, labels):
        return getattr(sys, "left_by_test", (None, None))[1], resident()

    spark.range(0, 32, 1, 32).mapInArrow(leave, "id long").count()
    before, now = fit_on_sample(odd_docs, odd_docs.selectExpr("doc_id", "lang AS label"), fit)
    assert before is not None and now < before - 150
