"""Document operators against brute-force versions, on small rows with odd ones among them."""

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import storage, toxicity
from tickerlake.llm.benchmark_passages import benchmark_passages
from tickerlake.llm.exact_copies import CuckooFilter, LiveDigests, exact_copies
from tickerlake.llm.jaccard_join import DEPTH, runs_for, similar_documents
from tickerlake.llm.personal_data import personal_data
from tickerlake.llm.shards import contiguous_shards


def documents(spark, texts):
    """Documents with keys 3, 10, 17 and so on, and other columns whose names the operators use themselves."""
    rows = [(3 + 7 * number, text, "x", None) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, digest string")


def keyed(texts):
    return {3 + 7 * number: text or "" for number, text in enumerate(texts)}


def test_cuckoo_filter_holds_inserted_keys_until_they_are_deleted():
    keys = [int(x) for x in np.random.default_rng(2).integers(0, 2 ** 63, 5000)]
    filled = CuckooFilter(6000)
    assert all(filled.insert(key) for key in keys) and all(key in filled for key in keys)
    for key in keys[:4000]:
        filled.delete(key)
    assert all(key in filled for key in keys[4000:]) and sum(key in filled for key in keys[:4000]) < 40


def test_live_digests_grow_and_forget():
    live, digests = LiveDigests(capacity=16), [hashlib.sha256(b"%d" % n).hexdigest() for n in range(2000)]
    for keep, digest in enumerate(digests * 2):
        live.add(digest, keep)
    live.discard(digests[5])
    live.add(digests[5], 1)
    assert {digest: tuple(rest) for digest, *rest in live.rows()} == {d: (2000 + n, 2) for n, d in enumerate(digests)} | {digests[5]: (1, 1)}


def test_exact_copies(spark):
    texts = ["Same", "same", None, "", "É", "é", "other", *["hot"] * 500]
    got = {row.doc_id: row for row in exact_copies(documents(spark, texts)).collect()}
    norm = {key: text.encode().lower() for key, text in keyed(texts).items()}
    for key, text in norm.items():
        group = [other for other, value in norm.items() if value == text]
        assert (got[key].keep_id, got[key].group_size, got[key].kept) == (max(group), len(group), key == max(group))
        assert got[key].text_sha256 == hashlib.sha256(text).hexdigest()
    withdrawn = exact_copies(documents(spark, texts), withdrawn=spark.createDataFrame([("HOT",)], "text string"))
    assert withdrawn.where("kept").count() == len(set(norm.values())) - 1
    assert exact_copies(documents(spark, [])).count() == 0


def test_contiguous_shards(spark):
    texts = ["x" * (number * 37 % 101) for number in range(700)] + [None, ""]
    rows = contiguous_shards(documents(spark, texts), "doc_id", F.octet_length("text") + 1, 9).toPandas().sort_values("doc_id")
    assert rows.doc_id.tolist() == list(keyed(texts)) and rows["shard"].is_monotonic_increasing
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 9 and sizes.max() - sizes.min() <= 2 * 101
    assert all(own.slot.tolist() == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert contiguous_shards(documents(spark, []), "doc_id", F.lit(1), 9).count() == 0


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents_match_all_pairs(spark):
    draw = random.Random(4)
    base = [f"w{draw.randint(0, 400)}" for _ in range(120)]
    near = [" ".join([*base[:at], "changed", *base[at + 1:]]) for at in range(0, 120) for _ in range(3)]
    other = [" ".join(draw.choices(base, k=60)) for _ in range(40)]
    texts = [*near, *other, *other[:5], "", None, "a b", "A, b!", " ".join(base[:100]), " ".join(base[:80])]
    got = {row.doc_id: (row.class_id, row.n_links) for row in similar_documents(documents(spark, texts)).collect()}
    sets = {key: shingles(text) for key, text in keyed(texts).items()}
    links = {key: set() for key in sets}
    for one, two in itertools.combinations(sets, 2):
        if sets[one] and len(sets[one] & sets[two]) >= 0.8 * len(sets[one] | sets[two]):
            links[one].add(two)
            links[two].add(one)
    for key in links:
        reached, todo = {key}, [key]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert got[key] == (min(reached), len(links[key])), key
    assert similar_documents(documents(spark, [])).count() == 0


def test_benchmark_passages(spark):
    draw = random.Random(6)
    words = lambda n: [f"t{draw.randint(0, 10 ** 6)}" for _ in range(n)]
    items = [words(n) for n in (15, 20, 33, 40)]
    benchmark = spark.createDataFrame([*((n, " ".join(item)) for n, item in enumerate(items)), (9, None), (8, "too short")], "item_id long, text string")
    texts = [" ".join([*words(30), *items[0], *words(5)]), " ".join(items[1]).upper(), " ".join([*words(3), *items[2][:2], "new", *items[2][2:]]),
             " ".join([*items[3][:20], *words(30)]), " ".join(items[3][2:]), " ".join(words(500)), "too short", None, ""]
    rows = benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in rows} == {(3, 0), (10, 1), (17, 2), (31, 3)}
    assert {row.item_id: row.first_word for row in rows}[0] == 30
    assert benchmark_passages(documents(spark, []), benchmark).count() == 0


def weighted(words):
    return Counter(tuple(words[at:at + 5]) for at in range(len(words) - 4))


@pytest.mark.parametrize("most_broadcast", [storage.MOST_BROADCAST, 0])
def test_benchmark_passages_match_a_search_of_all_windows(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(storage, "MOST_BROADCAST", most_broadcast)
    draw = random.Random(12)
    words = lambda n: [f"t{draw.randint(0, 10 ** 6)}" for _ in range(n)]
    items = [words(n) for n in (104, 104, 60, 25, 12, 5)] + [["again", "and"] * 20]
    texts = [[*words(9), *item[trim:half], *words(new), *item[half:len(item) - trim], *words(30)]
             for item in items for half in [len(item) // 2] for trim in range(5) for new in range(3)]
    texts += [item[cut:] for item in items for cut in range(0, 20, 3)] + [words(300), items[0] * 3, ["again", "and"] * 60, items[3] + items[3][:15]]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    got = {(row.doc_id, row.item_id): (round(row.similarity, 9), row.first_word) for row in benchmark_passages(documents(spark, map(" ".join, texts)), benchmark).collect()}
    want = {}
    for (number, text), (which, item) in itertools.product(enumerate(texts), enumerate(items)):
        size, shingles = min(len(item), len(text)), weighted(item)
        for start in range(len(text) - size + 1) if size >= 5 else ():
            found = weighted(text[start:start + size])
            same = (found & shingles).total() / (found | shingles).total()
            if same >= 0.8:
                want[3 + 7 * number, which] = max(want.get((3 + 7 * number, which), (0, 0)), (round(same, 9), -start))
    assert got == {pair: (same, -back) for pair, (same, back) in want.items()}
    assert len(want) > 60


def test_benchmark_passages_keep_texts_with_missing_and_shared_keys_apart(spark):
    item = [f"word{n}" for n in range(30)]
    halves = " ".join(item[:15]), " ".join(item[15:])
    rows = [(None, text) for text in halves] + [(1, text) for text in halves] + [(2, " ".join(item)), (2, " ".join(item)), (2, "x"), (None, None)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [row.doc_id for row in benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()] == [2]


# The numbers and addresses below are made up for the test.
PERSONAL = ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 +1 (22) 333-4444, 4111 1111 1111 1111", "\U0001f600 x@y.zz 300.1.1.1", None, "", "1 " * 30_000, "a" * 100_000 + "@"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_personal_data(spark):
    got = {row.doc_id: row for row in personal_data(documents(spark, PERSONAL)).collect()}
    for key, text in keyed(PERSONAL).items():
        mails = [] if len(text) > 50_000 else [m.span() for m in re.finditer(BASE["email"], text)]
        addresses = [m.span() for m in re.finditer(BASE["ip"], text[:50_000]) if all(int(part) < 256 for part in m[0].split("."))]
        assert [(f.start, f.end) for f in got[key].findings if f.kind == "email"] == mails
        assert [(f.start, f.end) for f in got[key].findings if f.kind == "ip"] == addresses
    assert (got[3].n_card, got[3].n_phone) == (1, 1)
    more = personal_data(documents(spark, ["iban GB82 WEST 1234 5698 7654 32", "iban GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789"]))
    assert [row.spans for row in more.orderBy("doc_id").collect()] == ["iban:5:32", "", "id_number:4:15", ""]


def test_low_similarities_get_the_runs_they_need(spark):
    for threshold in (0.3, 0.5, 0.8):
        assert 1 - (1 - threshold ** DEPTH) ** runs_for(0.995, threshold) >= 0.995
    texts = [" ".join(f"w{pair}x{n}" for n in range(start, start + 20)) for pair in range(40) for start in (0, 10)]  # a third in common
    got = similar_documents(documents(spark, texts), threshold=0.3, shingle=1).orderBy("doc_id").collect()
    assert [row.class_id for row in got] == [3 + 14 * (n // 2) for n in range(len(texts))]


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, in sentences made up for the test.
    belgian, spanish, norwegian = "BE68539007547034", "ES91 2100 0418 4502 0005 1332", "NO9386011117947"
    texts = [f"{belgian} BIC GKCCBEBB", f"{spanish} I will pay", f"{belgian} EUR 20", f"{spanish} 2024", f"\U0001f600 {belgian} {belgian} {norwegian} OK",
             f"BE12 ABCD {belgian}", f"{belgian}7"]
    got = [row.spans for row in personal_data(documents(spark, texts)).select("doc_id", F.array_join(F.transform(
        F.filter("findings", lambda f: f["kind"] == "iban"), lambda f: F.concat_ws(":", f["start"], f["end"])), ",").alias("spans")).orderBy("doc_id").collect()]
    assert got == ["0:16", "0:29", "0:16", "0:29", "2:18,19:35,36:51", "10:26", ""]


@pytest.fixture(scope="module")
def insults():
    """Made-up texts, a third of which hold one of three made-up insults."""
    draw = random.Random(8)
    words = [f"word{n}" for n in range(300)]
    rows = []
    for _ in range(900):
        toxic, text = draw.random() < 0.33, draw.choices(words, k=draw.randint(5, 60))
        rows.append((" ".join([*text, draw.choice(["zorg", "blick", "fump"]), *text[:3]] if toxic else text), int(toxic)))
    return rows


def test_learning_takes_little_memory_beyond_its_state():
    tracemalloc.start()
    model = toxicity.learn([np.arange(9, dtype=np.uint32), np.arange(5, 14, dtype=np.uint32)] * 40, [1, 0] * 40, passes=3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.hashes) and peak < 4 * 8 * toxicity.COORDINATES


def test_toxicity_on_held_out_texts(spark, insults):
    docs = documents(spark, [text for text, _ in insults] + [None, ""])
    labels = spark.createDataFrame([(3 + 7 * n, label if n % 50 else None) for n, (_, label) in enumerate(insults)], "doc_id long, toxic int")
    held = lambda key: zlib.crc32(str(key).encode()) % 4 == 2
    model = toxicity.train(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    got = toxicity.score(docs, model).toPandas().set_index("doc_id")
    right = [got.predicted[3 + 7 * n] == label for n, (_, label) in enumerate(insults) if held(3 + 7 * n)]
    assert len(got) == len(insults) + 2 and np.mean(right) > 0.97 and got.score.between(0, 1).all()
    assert len(model.hashes) < 2000
    assert toxicity.train(docs, labels.limit(0)).scores(pd.Series(["a", ""])).max() < 1e-9  # nothing says what is toxic
