"""Line deduplication: SimHash bits, exact and near repeats, and what must stay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadlake.llm import line_dedup
from roadlake.llm.line_dedup import dedup_lines, simhash, simhash_sums


def test_simhash_is_the_majority_of_bits(spark):
    rng = random.Random(6)
    rows = [(i, n, rng.getrandbits(64) - 2**63) for i, n in enumerate((1, 2, 7, 255, 256, 1023, 1024)) for _ in range(n)]
    table = spark.createDataFrame(rows, "line int, words int, h bigint").groupBy("line", "words").agg(*simhash_sums(F.col("h"), F.col("words")))
    for row in table.select("line", "words", simhash(F.col("words")).alias("bits")).collect():
        own = [h for line, _, h in rows if line == row.line]
        counted = [step + lane for step in range(8) for lane in range(0, 60, 10)]
        expected = sum(1 << b for b in counted if 2 * sum(h >> b & 1 for h in own) > len(own))
        assert row.bits == (expected if len(own) < 1024 else None)


def test_first_occurrence_stays(documents):
    rng = random.Random(7)
    line = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    common, own, long = line(7), [line(12) for _ in range(6)], line(200)
    near = long.split()
    near[100] = "changed"
    texts = [
        f"{own[0]}\n{common}\nshort line\n\n{long}",
        f"{common.upper()}!\n{own[1]}\nshort line\n",
        " ".join(near) + "\n" + own[2],
        f"{own[3]}\n{own[3]}",
        common,
        None,
        "",
    ]
    docs = documents(texts)
    kept = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert kept == {0: texts[0], 1: f"{own[1]}\nshort line\n", 2: own[2], 3: own[3], 4: "", 5: None, 6: ""}
    assert dedup_lines(docs).columns == docs.columns
    assert {r.doc_id for r in dedup_lines(docs, keep_emptied=False).collect()} == {0, 1, 2, 3, 5, 6}
    assert dedup_lines(documents([])).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_copies(rng, lengths):
    """Lines of made-up words, each followed by a copy with as many edits as 80 percent allow, or one more."""
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.choice((2, 3, 6))))
    lines = []
    for n in lengths:
        line = [word() for _ in range(n)]
        near = list(line)
        for place in rng.sample(range(n), n // 5 + rng.choice((0, 0, 1))):
            near[place] = word()
        if rng.random() < 0.3:
            near.pop(rng.randrange(n))
        lines += [line, near]
    return lines


def assert_like_brute_force(documents, lines, recall, percent=80):
    alike = lambda a, b: 100 * edits(a, b) <= (100 - percent) * max(len(a), len(b))
    gone = {i + 1 for i in range(0, len(lines), 2) if len(lines[i + 1]) >= 5 and alike(lines[i], lines[i + 1])}
    assert len(lines) / 8 < len(gone) < len(lines) / 2
    kept = dedup_lines(documents([" ".join(line) for line in lines]), percent=percent)
    found = {r.doc_id for r in kept.where("text = ''").collect()}
    assert found <= gone and len(found) >= recall * len(gone), (len(found & gone), len(gone), found - gone)


def test_near_copies_match_brute_force(documents):
    rng = random.Random(8)
    assert_like_brute_force(documents, near_copies(rng, [rng.randrange(11, 60) for _ in range(600)]), recall=0.9)


def test_near_copies_of_short_lines_match_brute_force(documents):
    rng = random.Random(9)
    assert_like_brute_force(documents, near_copies(rng, [rng.randrange(5, 11) for _ in range(300)]), recall=0.98)


def test_long_lists_lose_no_partner(documents, monkeypatch):
    """Lines that share a long passage, each with one near copy that is far from it in the list."""
    monkeypatch.setattr(line_dedup, "CHUNK", 7)
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    passage = ["extraordinary", "circumstances", "notwithstanding", "considerations", "responsibilities", "understandings", "representatives", "characteristics"]
    lines = []
    for _ in range(60):
        own = [word() for _ in range(20)]
        near = list(own)
        near[rng.randrange(20)] = word()
        lines += [own + passage, near + [word() for _ in range(rng.randrange(3))] + passage]
    kept = dedup_lines(documents([" ".join(line) for line in lines]))
    assert {r.doc_id for r in kept.where("text = ''").collect()} == set(range(1, 120, 2))


def test_a_quoted_passage_does_not_pair_all_lines(documents, monkeypatch):
    """Different lines of made-up words that quote one passage, each with a near copy: few pairs are compared, and none is lost."""
    met, pairs = [], line_dedup._pairs
    monkeypatch.setattr(line_dedup, "_pairs", lambda found, percent: met.append(found.count()) or pairs(found, percent))
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    passage = ["extraordinary", "circumstances", "notwithstanding", "considerations", "responsibilities", "understandings", "representatives", "characteristics"]
    lines = []
    for _ in range(150):
        own = [word() for _ in range(32)]
        near = list(own)
        near[rng.randrange(32)] = word()
        lines += [own + passage, near + passage]
    kept = dedup_lines(documents([" ".join(line) for line in lines]))
    assert {r.doc_id for r in kept.where("text = ''").collect()} == set(range(1, 300, 2))
    assert sum(met) < 40 * len(lines)


def test_alike_lines_that_quote_a_passage_meet_by_their_last_common_run(documents):
    """Made-up lines that quote one passage. Each has a copy with as many edits as 80 percent allow, spread so that few runs are left."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    passage = ["extraordinary", "circumstances", "notwithstanding", "considerations", "responsibilities", "understandings", "representatives", "characteristics"]
    lines = []
    for _ in range(300):
        own = [word() for _ in range(52)]
        near = list(own)
        for place in range(2, 50, 4):
            near[place] = word()
        lines += [own + passage, near + passage]
    kept = dedup_lines(documents([" ".join(line) for line in lines]))
    assert {r.doc_id for r in kept.where("text = ''").collect()} == set(range(1, 600, 2))


def test_rows_that_repeat_an_id(documents):
    one, two, three = ("alpha beta gamma delta epsilon", "red orange yellow green blue", "north east south west centre")
    docs = documents([(1, f"{one}\n{two}"), (2, one), (2, f"{three}\n{two}"), (3, three), (3, three), (4, None), (4, None)])
    kept = dedup_lines(docs.select("doc_id", "text")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, f"{one}\n{two}"), (2, ""), (2, three), (3, ""), (4, "")]


def test_runs_cannot_be_null_and_so_are_sorted_as_plain_numbers(spark):
    lines = spark.createDataFrame([([3, 1, 2, 3, 1, 2],), ([1, 2],)], "codes array<smallint>").select(line_dedup._all_runs(F.col("codes")).alias("runs"))
    assert not lines.schema["runs"].dataType.containsNull
    assert [len(row.runs) for row in lines.collect()] == [3, 0]
