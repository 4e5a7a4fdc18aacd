"""The corpus operators against brute-force versions.  All texts, addresses and
numbers are made up for the tests."""

import itertools
import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchside.llm import near_duplicates, quality, toxicity
from pitchside.llm.contamination import drop_contaminated, find_passages
from pitchside.llm.encoding import Encoder
from pitchside.llm.licenses import find_licenses
from pitchside.llm.near_duplicates import find_groups, keep_one_of_each
from pitchside.llm.packing import build_sequences, pack_documents, plan_sequences
from pitchside.llm.privacy import base_spans, find_personal_data, redact, replace_spans
from pitchside.llm.quality import judge_documents, keep_good
from pitchside.llm.records import read_records, record_digests, write_records
from pitchside.llm.sharding import assign_shards, fill_table
from pitchside.llm.toxicity import score_toxicity
from pitchside.llm.url_rules import judge_urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, size int, id string, score double, band long, length int, text_hash string, shard string, spans string"


def words(n, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def docs(spark, *rows):
    return spark.createDataFrame([(*r, 1, "x", 0.5, 7, 3, "y", "z", "s") for r in rows], DOCS)


def odd(spark):
    """Null, empty and blank texts, a null doc_id, a repeated row and one long word."""
    text = " ".join(words(80, 1))
    return docs(spark, (1, None), (2, ""), (3, " \n "), (None, text), (4, text), (4, text), (5, "é" * 50_000), (6, text + " end"))


def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (6, 0, 1), (4, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int")


def items(spark):
    return spark.createDataFrame([(1, " ".join(words(30, 1)[5:]), "x"), (2, None, "x"), (None, "a b", "x")], "item_id long, text string, size string")


def test_empty_tables(spark, scratch):
    none = docs(spark)
    assert assign_shards(none, "doc_id", ["a"]).count() == 0
    write_records(none, f"{scratch}/no-records", TOKENIZER, 2)
    assert record_digests(spark, f"{scratch}/no-records").count() == 0
    assert pack_documents(none, TOKENIZER)[1].count() == 0
    assert find_groups(none).count() == 0
    assert judge_documents(none, labels(spark)).count() == 0
    assert find_passages(none, items(spark)).count() == 0
    assert find_personal_data(none).count() == 0
    assert find_licenses(none).count() == 0
    assert score_toxicity(none, labels(spark)).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).count() == 0
    assert find_passages(odd(spark), items(spark).limit(0)).count() == 0


def test_odd_rows(spark, scratch):
    rows = odd(spark)
    assert assign_shards(rows, "doc_id", ["a", "b"]).count() == 8
    write_records(rows, f"{scratch}/odd-records", TOKENIZER, 2)
    assert record_digests(spark, f"{scratch}/odd-records").count() == 8
    groups = {r.doc_id: r.class_id for r in find_groups(rows).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 4}
    alone = keep_one_of_each(rows)
    assert alone.columns == rows.columns and sorted(r.doc_id for r in alone.collect()) == [1, 2, 3, 4, 5]
    judged = {r.doc_id: r for r in judge_documents(rows, labels(spark)).collect()}
    assert judged[1].n_words == 0 and judged[1].base_failed and judged[4].n_words == 80
    assert sorted(str(r.doc_id) for r in keep_good(rows, labels(spark).limit(0)).collect()) == ["4", "4", "6", "None"]
    assert {r.doc_id for r in find_passages(rows, items(spark)).collect()} == {4, 6}
    assert {r.doc_id for r in drop_contaminated(rows, items(spark)).collect()} == {1, 2, 3, 5}
    assert find_personal_data(rows).count() == 8
    assert redact(rows).exceptAll(rows).count() == 0
    assert score_toxicity(rows, labels(spark)).filter("score between 0 and 1").count() == 8
    assert find_licenses(rows).count() == 0


def test_shards_hold_equal_slots_and_few_move():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 1009), fill_table(names[:-1], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * len(before)


def test_encoder_gives_the_ids_of_whole_texts():
    texts = ["It's a DOG's life, ISN'T it?! ...", "naïve Σ ΟΔΟΣ İstanbul 12a 3.5\t x y", "<|endoftext|> end", "a\r\nb  c", "", "étude, ÉTUDE."]
    pick = random.Random(4)
    bits = [*"aBZ09 '',.<>|!?\n\t\u0338\u0301=é“İΣςß½中\x00\x85-_", "'s", "'LL", "ll", "\r"]
    texts += ["".join(pick.choices(bits, k=pick.randrange(40))) for _ in range(5000)]
    encode = Encoder(TOKENIZER)
    for some in (texts, texts[3:], [" "], []):  # the first holds a special token
        assert encode.encode(pa.array(some, pa.string())) == encode._encode_each(some) == encode.encode(pa.array(some, pa.string()))
    assert encode.encode(pa.array([None, "a"], pa.string()))[0] == b""


def test_records_round_trip_and_damage(spark, scratch):
    folder = f"{scratch}/records"
    write_records(docs(spark, (5, "one two"), (-3, "three"), (9, None)), folder, TOKENIZER, 2)
    encode = Encoder(TOKENIZER)
    want = [np.frombuffer(x, encode.dtype).tolist() + [2] for x in encode.encode(pa.array(["three", "one two", ""]))]
    rows = sorted(read_records(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    found = {r.doc_id: r for r in record_digests(spark, folder).collect()}
    assert [found[i].start for i in (-3, 5, 9)] == [0, len(want[0]), len(want[0]) + len(want[1])]
    assert found[9].ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())
    path = folder.removeprefix("file://")
    name = next(x for x in sorted(os.listdir(path)) if x.endswith(".records"))
    with open(f"{path}/{name}", "r+b") as file:  # deliberately corrupted
        file.seek(14)
        file.write(b"\x01\x02")
    with pytest.raises(Exception, match="damaged"):
        read_records(spark, folder).collect()


def test_lost_or_cut_record_files_stop_the_read(spark, scratch):
    folder = f"{scratch}/records"
    write_records(docs(spark, *((i, "one two") for i in range(400))), folder, TOKENIZER, 2)
    assert sorted((r.doc_id, r.start) for r in record_digests(spark, folder).collect()) == [(i, 3 * i) for i in range(400)]
    name = sorted(x for x in os.listdir(folder) if x.endswith(".records"))[-1]
    size = os.path.getsize(f"{folder}/{name}")
    records = spark.read.parquet(f"{folder}/index").agg(F.max(F.struct("file", "position"))).first()[0].position
    assert 0 < records < size
    for end in (records, 0):  # deliberately cut after a whole record
        os.truncate(f"{folder}/{name}", end)
        with pytest.raises(Exception, match="damaged"):
            read_records(spark, folder).collect()


def test_encoder_reaches_workers_without_the_library(tmp_path):
    from pyspark import cloudpickle

    from pitchside.llm.encoding import encoder
    from pitchside.session import ship_python_code

    ship_python_code()
    (tmp_path / "task").write_bytes(cloudpickle.dumps(lambda: encoder(TOKENIZER) is encoder(TOKENIZER)))
    code = "import pickle; assert pickle.load(open('task', 'rb'))()"
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, check=True, env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})


def test_plan_is_close_to_the_best_possible():
    lengths, counts = np.unique(np.random.default_rng(1).integers(1, 101, 5000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    plan = plan_sequences(histogram, 100)
    for length, runs in plan.groupby("length"):
        assert (runs["count"] * runs["copies"]).sum() == histogram[length]
    used = int((plan["sequence"] + plan["copies"]).max())
    assert used <= 1.01 * -(-int(lengths @ counts) // 100)


def test_packed_sequences_hold_every_piece_once(spark):
    rows = docs(spark, *((i, " ".join(words(i % 40, i))) for i in range(200)))
    pieces, placed = pack_documents(rows, TOKENIZER, capacity=64)
    got = build_sequences(pieces, placed).collect()
    assert all(len(r.ids) <= 4 * 64 for r in got)
    assert sum(len(r.ids) for r in got) == 4 * pieces.agg(F.sum("length")).first()[0]
    assert sum(len(r.doc_ids) for r in got) == pieces.count()


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(0)
    a, n = pick.integers(0, 2**63, 200).astype(np.uint64), pick.integers(1, 6, 200)
    m = np.where(np.arange(200) < 80, pick.integers(1, 9, 200), n)
    s = near_duplicates.signatures(np.tile(a, 2), np.repeat([0, 1], 200), np.concatenate([n, m]), 2, 8000)
    assert abs((s[0] == s[1]).mean() - np.minimum(n, m).sum() / np.maximum(n, m).sum()) < 0.03


def test_near_duplicates_match_all_pairs(spark):
    """Copies of one text with more and more words changed, all pairs compared."""
    pick, original, texts = random.Random(2), words(120, 3), {}
    for i in range(120):
        copy = list(original)
        for at in pick.sample(range(120), i % 9):
            copy[at] = words(1, 1000 * i + at)[0]
        texts[i] = copy
    runs = {i: set(zip(*(t[j:] for j in range(5)))) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(texts, 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            parent[max(top(a), top(b))] = min(top(a), top(b))
    got = {r.doc_id: r.class_id for r in find_groups(docs(spark, *((i, " ".join(t)) for i, t in texts.items()))).collect()}
    assert got == {i: top(i) for i in texts}


def test_passages_with_changed_words(spark):
    item = words(40, 5)
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    rows = docs(spark, (1, " ".join(words(50, 6) + changed)), (2, " ".join(words(90, 7))), (3, " ".join(words(50, 8) + item[:6])))
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_passages(rows, bench).collect()] == [(1, 7)]


def test_repeated_words_and_learned_rules():
    assert quality.count_repeated("a b c x a b c".encode().split()) == 6
    assert quality.count_repeated("a a a a a".encode().split()) == 5
    pick = np.random.default_rng(3)
    x, y = pick.random(3000), pick.random(3000)
    rules = quality.learn_rules({"x": x[:2000], "y": y[:2000]}, ((x > 0.7) & (y < 0.5))[:2000])
    hit = np.any([quality._covers(r, {"x": x[2000:], "y": y[2000:]}) for r in rules], axis=0)
    assert (hit == ((x > 0.7) & (y < 0.5))[2000:]).mean() > 0.95


def test_personal_data(spark):
    text = "Ünal: a.b+c@mail.example.org, 10.0.0.255 300.1.1.1, 4111 1111 1111 1111 or +1 (212) 555-0100."
    found = [(kind, text[a:b]) for kind, a, b in base_spans(text)]
    assert found == [("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert replace_spans("abcdef", [("email", 1, 3), ("clue", 4, 5)]) == "a[email]df"
    # The same word beside one address in ever new sentences gives the address away.
    rows = [(i, " ".join([*words(9, i), "zanzibar", *words(1, 500 + i), "me@x.example.org", *words(9, 900 + i)])) for i in range(8)]
    rows += [(100 + i, " ".join(words(30, 2000 + i))) for i in range(60)] + [(200, "they saw zanzibar once")]
    clean = {r.doc_id: r.text for r in redact(docs(spark, *rows)).collect()}
    assert "[email]" in clean[0] and "zanzibar" not in clean[0] and clean[100] == rows[8][1]


def test_license_notice_places(spark):
    text = "Ünï text before it. Released under the MIT License. And more words after it. released under the mit license"
    got = sorted((r.start, r.end) for r in find_licenses(docs(spark, (1, text), (2, "under the license of it all"))).collect())
    assert [text[a:b].lower() for a, b in got] == ["released under the mit license"] * 2


def test_toxic_words_decide(spark):
    """Made-up insults stand in every third text."""
    rows = [(i, " ".join([*words(20, i), *(["zork", words(1, 7000 + i)[0], "blarg"] if i % 3 == 0 else []), *words(20, 3000 + i)])) for i in range(300)]
    truth = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs(spark, *rows), truth).collect()}
    assert all((got[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert toxicity.calibrate(np.zeros(0), np.zeros(0, bool))[0] > 0


def test_all_toxic_words_count(spark, monkeypatch):
    """Made-up insults, more than a task loads at a time; one text stands there twice."""
    insults = words(12, 77)
    rows = [(i, " ".join([*words(9, i), *([insults[i // 2 % 12], words(1, 7000 + i)[0], insults[i // 2 % 11]] if i % 2 else []), *words(9, 3000 + i)])) for i in range(400)]
    truth = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    scores = lambda: sorted((r.doc_id, round(r.score, 9)) for r in score_toxicity(docs(spark, *rows, rows[5]), truth).collect())
    whole = scores()
    monkeypatch.setattr(toxicity, "PART_WORDS", 5)
    assert scores() == whole and len(whole) == 401
    assert all((score >= 0.5) == (i % 2 == 1) for i, score in whole)


def test_words_after_very_many_others():
    """A word is counted after each of 200,000 different ones."""
    text = " ".join(f"w{i} the" for i in range(200_000))
    batch = pa.RecordBatch.from_pydict({"text": [text], "toxic": [0]})
    the = toxicity.hash_words(pa.array(["the"])).hash.view(np.int64)[0]
    found = pa.Table.from_batches(list(toxicity._followed([batch])))
    assert len(np.unique(found["pair"].to_numpy()[found["word"].to_numpy() == the])) == 200_000


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {1: "http://A.Example.NET/en/x?q#f", 2: "https://b.net/y", 3: "http://bnet/z", 4: None, 5: "no mark", 6: "http://x.net", 7: "http://notexample.net/en/"}
    rows = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, tokens string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(rows, rules).collect()}
    assert got == {1: ("a.example.net", "/en/x", "example.net/en/"), 2: ("b.net", "/y", "net/"), 3: ("bnet", "/z", None), 4: ("", "", None),
                   5: ("", "", None), 6: ("x.net", "", None), 7: ("notexample.net", "/en/", "net/")}
    many = [(i, f"http://{'spam' if i % 2 else 'good'}.{'net' if i % 2 else 'example.net'}/{'' if i % 2 else 'en/'}{i}") for i in range(100)]
    more = spark.createDataFrame([*many, (200, "http://spam.com/1"), (201, "http://good.com/1")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(more, rules).collect()}
    assert got[200] == "block" and got[201] == "allow"


def test_urls_with_many_shared_parameters(spark):
    """Forty parameters that always come together: a rule needs only one of them."""
    names = "&".join(f"p{i}=1" for i in range(40))
    rows = [(i, f"http://{'a.net' if i % 2 else 'b.org'}/{'x' if i % 2 else 'y'}?{names if i % 2 else ''}") for i in range(100)]
    rows += [(200, "http://c.com/?p7=2"), (201, "http://c.com/y"), (202, "http://c.com/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, {"net/": "block", "org/": "allow"}, default="none").collect()}
    assert (got[200], got[201], got[202]) == ("block", "allow", "none")
