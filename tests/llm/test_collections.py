"""Shards, manifests and spelling variants against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ordermart.llm import manifest, shards, spelling


def _sharded(frame, count, slack=0.01):
    return shards.balanced_shards(frame, F.octet_length("text"), F.col("text"), F.col("doc_id"), count, slack)


def test_shards_are_balanced_gapless_and_keep_every_row(spark, tmp_path):
    draw = random.Random(1)
    texts = ["x" * draw.randint(1, 400) + str(number) for number in range(900)] + ["copy" * 30] * 500 + [None, None, "", "twin", "twin"]
    rows = [(number, text, "s", "t") for number, text in enumerate(texts)] + [(None, "nameless", "s", "t"), (7, texts[7], "s", "t")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string, part string")
    found = _sharded(frame, 10).collect()
    assert Counter((row.doc_id, row.text, row.part) for row in found) == Counter((number, text, "t") for number, text, *_ in rows)
    own = defaultdict(list)
    for row in found:
        own[row.shard].append(row)
    sizes = [sum(max(1, len(row.text or "")) for row in own[number]) for number in range(10)]
    assert max(sizes) - min(sizes) <= 2 * 405 and sum(map(len, own.values())) == len(rows)
    assert all(sorted(row.slot for row in part) == list(range(len(part))) for part in own.values())
    assert len({row.shard for row in found if row.text == "twin"}) == 1
    shards.write_shards(_sharded(frame, 10), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=3")).count() > 0
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_small_groups_stay_whole_over_partition_borders(spark):
    """With much slack every group stays together, wherever the range partitions end."""
    rows = [(number, f"text {number % 60}") for number in range(3000)]
    found = _sharded(spark.createDataFrame(rows, "doc_id long, text string"), 5, slack=0.5).collect()
    homes = defaultdict(set)
    for row in found:
        homes[row.text].add(row.shard)
    assert {len(home) for home in homes.values()} == {1} and {row.shard for row in found} == set(range(5))


def test_no_rows_give_no_shards_forms_or_proofs(spark):
    assert _sharded(spark.createDataFrame([], "doc_id long, text string"), 5).count() == 0
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
    assert manifest.with_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "doc_id", "lang").count() == 0


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(level: list[str]) -> str:
    while len(level) > 1:
        level = [_digest(*level[at : at + 8]) for at in range(0, len(level), 8)]
    return level[0]


def test_proofs_lead_to_the_root_and_betray_changes(spark):
    """Groups of many sizes, a missing group, missing and repeated keys, and a column named like a result."""
    rows = [(number, lang) for lang, count in (("b", 600), ("a", 9), ("é", 1), (None, 65), ("c", 8)) for number in range(count)]
    rows += [(None, "a"), (3, "a"), (3, "a")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string").withColumns({"root": F.lit("mine"), "place": F.lit("kept"), "leaf": manifest.record_digest(F.col("doc_id"), F.col("lang"))})
    proven = manifest.with_proofs(frame, "doc_id", "lang")
    found = proven.select("*", manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"), manifest.folded_root(F.lit("0" * 64), F.col("proof")).alias("forged")).collect()
    assert len(found) == len(rows) and {row.place for row in found} == {"kept"}
    groups = defaultdict(list)
    for row in found:
        groups[row.lang].append((row.doc_id is not None, row.doc_id or 0, row.leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: _top([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    root = _top([tops[lang] for lang in order])
    assert all(row.root == row.folded == root and row.subroot == tops[row.lang] and row.forged != root for row in found)
    (lone,) = [row for row in found if row.lang == "é"]
    assert lone.leaf == lone.subroot == _digest("1:0", "2:é")


def _one_letter_apart(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def test_word_index_finds_words_one_letter_apart():
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(500)})
    index = spelling.WordIndex(words)
    for word in [*words, "", "zzz", "abababab"]:
        assert sorted(index.near(word)) == [other for other in words if _one_letter_apart(word, other)]


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    """Also where many words share a half, so that keys must be made longer."""
    draw = random.Random(3)
    counts = Counter({"".join(draw.choices("ab", k=draw.randint(4, 9))): draw.randint(1, 40) for _ in range(400)})
    counts.update({"garden": 40, "gardan": 9, "gardam": 3, "y" * 5000: 5, "y" * 5001: 12, "rare1": 2})
    near = {word: [other for other in counts if counts[other] >= 3 and len(other) >= 5 and _one_letter_apart(word, other)] for word in counts if counts[word] >= 3 and len(word) >= 5}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}
    expected = {}
    for word, others in near.items():
        root = word
        while root in form:
            root = form[root]
        expected[word] = (form.get(word), root, counts[word], len(others), counts[form[word]] if word in form else None)
    occurrences = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS time")
    for shared in (spelling.MAX_SHARED, 20):
        monkeypatch.setattr(spelling, "MAX_SHARED", shared)
        monkeypatch.setattr(spelling, "INDEX_WORDS", 50 * shared)
        assert {row[0]: tuple(row)[1:] for row in spelling.spelling_forms(occurrences).collect()} == expected
    assert expected["gardam"][1] == "garden"


def test_words_are_letter_runs(spark):
    (row,) = spark.createDataFrame([("Ça va-t-il, DÉJÀ? x2y Straße łódź",)], "text string").select(spelling.letter_runs(F.col("text")).alias("words")).collect()
    assert row.words == ["Ça", "va", "t", "il", "dÉjÀ", "x", "y", "straße", "ód"]
