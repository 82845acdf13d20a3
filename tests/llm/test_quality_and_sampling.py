"""Line quality, resampling and filling in the middle against plain versions, on small rows with odd ones among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tickerlake.llm.fill_in_middle import Units, fill_in_middle, restored
from tickerlake.llm.line_quality import MEASURES, line_quality, without_lines
from tickerlake.llm.target_resampling import resampled

ODD = [None, "", "x", "\n\n \t\r\n", "É é ß a\x1cb\x85c", "\U0001f600" * 9, "#1 & 2 | <3>\v\f$", "a a a a", "word " * 30_000, "<P> stays", "ab<S>", "12345678", "abcdefg ", "É"]


def documents(spark, texts, sources=None):
    """Keys 1, 2 and so on, a row without a key, and other columns whose names the operators use themselves."""
    rows = [(number or None, text, (sources or {}).get(number, "s"), 5, "x") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int, key string")


def mixed(draw, pool, most=60):
    return [" ".join(draw.choices(pool, k=draw.randint(0, most))) for _ in range(60)]


def test_quality_measures_match_a_plain_version(spark):
    draw = random.Random(3)
    texts = [*ODD, *mixed(draw, ["a", "b", "c\n", "d", "\n", "é", "#x"]), *mixed(draw, [f"w{n}" for n in range(3000)], 90), "same\nsame\n same \nsame"]
    got = {row.doc_id: row for row in line_quality(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {at + place for at, run in enumerate(runs) if times[run] > 1 for place in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = got[number or None]
        assert tuple(row[name] for name in MEASURES) == want, text
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert line_quality(documents(spark, [])).count() == 0


def test_documents_made_of_their_hosts_lines_are_rejected(spark):
    draw = random.Random(5)
    fresh = lambda words: " ".join(f"w{draw.randint(0, 10 ** 9)}" for _ in range(words))
    common, copied = fresh(60), fresh(80)
    texts = [*(f"{common.upper()}\n{fresh(100)}" for _ in range(12)), f"{common}\n{fresh(9)}", f" {common} \n{fresh(9)}", *[copied] * 40]
    found = line_quality(documents(spark, texts, {13: "elsewhere"}))
    kept = {row.doc_id: row.kept for row in found.collect()}
    assert [kept[number or None] for number in range(14)] == [True] * 12 + [False, True]  # other hosts may use the line
    assert all(kept[number] for number in range(14, len(texts)))  # copies of one text do not make its lines common
    rows = documents(spark, texts, {13: "elsewhere"}).join(found.select("doc_id", "common_lines"), "doc_id")
    left = {row.doc_id: row.left for row in rows.select("doc_id", without_lines(rows.text, rows.source, rows.common_lines).alias("left")).collect()}
    assert left[12] == texts[12].split("\n")[1] and left[13] == texts[13] and left[20] == copied


def draws(texts, target, longest, percent, least, seed, buckets):
    """What ``resampled`` should return, by its definition."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[at:at + size]).encode()) % buckets for size in range(1, longest + 1) for at in range(len(words) - size + 1)]

    source, wanted = (Counter(x for text in rows for x in features(text)[1]) for rows in (texts, target))
    gain = lambda x: math.floor(1000 * math.log((wanted[x] + 1) * (source.total() + buckets) / ((source[x] + 1) * (wanted.total() + buckets))))
    rows, large = {}, []
    for number, text in enumerate(texts):
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"{seed}:{number or ''}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows[number or None] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
        if len(words) >= least:
            large.append(number or None)
    large.sort(key=lambda number: (-rows[number][2], number or 0))
    for rank, number in enumerate(large[:percent * len(large) // 100], 1):
        rows[number][3] = rank
    return rows


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 70_000)])
def test_resampling_matches_its_definition(spark, longest, buckets):
    draw = random.Random(7)
    pool = [f"{draw.choice(['Ab', 'é', 'ß-', 'z'])}{n}" for n in range(300)]
    texts, target = [*ODD, *mixed(draw, pool), *mixed(draw, pool[:40])], [*mixed(draw, pool[:30]), None, ""]
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    got = resampled(documents(spark, texts), benchmark, percent=35, longest=longest, buckets=buckets).collect()
    assert {row.doc_id: [row.n_features, row.weight, row.score, row.rank] for row in got} == draws(texts, target, longest, 35, 20, 2024, buckets)
    assert resampled(documents(spark, []), benchmark).count() == 0
    assert resampled(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_units_end_where_a_pattern_says():
    draw = random.Random(9)
    for length in [*range(40), 1000]:
        for _ in range(20):
            text = "".join(draw.choices("abZz@[`{ 1é中\U0001f600\x00\x7f", k=length))
            ends = [len(text[:unit.end()].encode()) for unit in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
            units = Units(text.encode())
            assert [len(units), *(units.end(count) for count in range(len(units) + 1))] == [len(ends), 0, *ends]


def test_middles_go_last_and_come_back(spark):
    draw = random.Random(11)
    texts = [*ODD, *mixed(draw, ["one", "two,", "drei\n", "四", "\U0001f600 five"])]
    rows = fill_in_middle(documents(spark, texts))
    got = {row.doc_id: row for row in rows.withColumn("back", restored(rows.output, rows.form)).collect()}
    for number, text in enumerate(texts):
        row, text = got[number or None], text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{number or ''}".encode()).hexdigest()
        h = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
        first, last = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), *want)
        assert row.back == text
    assert {row.form for row in got.values()} == {"plain", "spm", "psm"} and fill_in_middle(documents(spark, [])).count() == 0
