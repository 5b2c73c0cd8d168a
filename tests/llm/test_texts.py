"""Text operators against brute force, libraries, round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm import chat, components, fingerprints, neighbours, ngram_join, packing, quality, repeats, sentencepieces, toxicity, warc

ODD_TEXTS = ["", " ", "a", "  two  spaces ", "tab\tand\r\nline\n\n end", "ünï 日本語 😀 ▁x", "x" * 3000, "</s><|endoftext|>[INST] ~1", "don't it's 12345"]
DOCUMENTS = "doc_id long, text string, lang string, phrases string"


def words(seed: int, count: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(count))


@pytest.fixture(scope="module")
def copies():
    """Copies, near copies, texts that share a passage, and odd rows."""
    base, passage = words(1, 120), words(2, 60)
    changed = base.split(" ")
    changed[60] = "other"
    rows = [base, base, " ".join(changed), words(3, 90) + " " + passage + " " + words(4, 90), words(5, 50) + " " + passage, None, "", "one two", "One  two", words(6, 200), "ab" * 300]
    return [(number, text, "en", None) for number, text in enumerate(rows)]


def test_sentencepieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    table = sentencepieces.piece_table(open(path, "rb").read())
    for text in [*ODD_TEXTS, words(7, 200)]:
        ids = [1, *library.encode(text), 2]
        packed, decoded = table.encode(text)
        assert list(struct.unpack(f"<{len(ids)}I", packed)) == ids
        assert decoded == library.decode(ids)


def test_packed_pieces_hold_all_tokens_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "a  <|endoftext|><|endoftext|> b <|endoftext", words(8, 2000), None]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for number, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == number), key=lambda row: row.piece)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [row.start for row in own] == np.cumsum([0, *[row.length for row in own[:-1]]]).tolist()
        assert sum(row.length for row in own) == len(ids) and all(row.length == 1024 for row in own[1:])
        assert b"".join(row.ids for row in own) == struct.pack(f"<{len(ids)}I", *ids)
    for sequence in {row.sequence_id for row in rows}:
        own = sorted((row for row in rows if row.sequence_id == sequence), key=lambda row: row.offset)
        assert [row.offset for row in own] == np.cumsum([0, *[row.length for row in own[:-1]]]).tolist()
        assert sum(row.length for row in own) <= 1024
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_local_search_needs_fewer_sequences_than_best_fit():
    """Without small pieces to fill gaps, changing places saves sequences; no piece is lost or split."""
    random = np.random.default_rng(12)
    for sizes in (random.integers(200, 600, 4000), np.clip(random.lognormal(5.8, 0.7, 6000), 150, 1023).astype(int)):
        packed = packing.pack(sizes)
        assert sorted(item for sequence in packed for item in sequence) == list(range(len(sizes)))
        assert max(sizes[sequence].sum() for sequence in packed) <= 1024
        plain, least = len(packing._best_fit(sizes, 1024)), -(-sizes.sum() // 1024)
        assert least <= len(packed) < plain
    assert packing.pack(np.array([], dtype=int)) == []


@pytest.mark.parametrize("crowd", [1_000, 1])
def test_repeats_equal_brute_force(spark, copies, crowd, monkeypatch):
    """Also where every shared core counts as crowded."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = {number: (text or "").encode() for number, text, *_ in copies}
    strings = Counter(data[at : at + 200] for data in texts.values() for at in range(len(data) - 199))
    documents = spark.createDataFrame(copies, DOCUMENTS)
    found = {row.doc_id: row for row in repeats.without_repeats(documents).collect()}
    assert len(found) == len(copies)
    for number, data in texts.items():
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 199):
            if strings[data[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert found[number].n_removed == gone.sum()
        assert found[number].text.encode() == bytes(np.frombuffer(data, dtype=np.uint8)[~gone])


@pytest.mark.parametrize("crowd", [1_000, 1])
def test_one_copy_of_repeats_stays(spark, crowd, monkeypatch):
    """A passage in several texts, twice in one of them, stays once; other words all stay."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    passage = words(20, 70)
    own = [words(21 + number, 60) for number in range(12)]
    texts = [f"{own[number]} {passage} {own[number + 1]}" for number in range(0, 10, 2)] + [f"{passage} {own[10]} {passage} {own[11]}", None, "short"]
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep_first=True).collect()
    left = {row.doc_id: row.text for row in found}
    assert sum(text.count(passage) for text in left.values()) == 1
    assert all(one[1:-1] in "\n".join(left.values()) for one in own) and left[6] == "" and left[7] == "short"
    strings = Counter(text[at : at + 200] for text in left.values() for at in range(len(text) - 199))
    assert max(strings.values()) == 1


@pytest.mark.parametrize("task_shingles", [ngram_join.RANGE_SHINGLES, 150])
def test_similar_groups_equal_brute_force(spark, monkeypatch, copies, task_shingles):
    """Also with tasks so small that groups are divided among them."""
    monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", task_shingles)
    drifting = words(11, 120).split(" ")
    for number in range(100, 120):  # each like the one before; the first and the last have little in common
        drifting[6 * (number - 100)] = f"new{number}"
        copies = [*copies, (number, " ".join(drifting), "en", None)]
    sets = {}
    for number, text, *_ in copies:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[number] = {tuple(own[at : at + 5]) for at in range(max(1, len(own) - 4))} if own else set()
    least = {number: number for number in sets}
    for _ in sets:
        for one, other in ((a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])):
            least[one] = min(least[one], least[other])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(spark.createDataFrame(copies, DOCUMENTS)).collect()}
    assert found == {number: (len(sets[number]), least[number]) for number in sets}
    assert ngram_join.similar_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(n, n + 1) for n in range(10, 30)] + [(100, n) for n in range(50, 60)] + [(5, 5), (None, 3)]
    found = {row.node: row.component for row in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{n: 10 for n in range(11, 31)}, **{n: 50 for n in [*range(51, 60), 100]}}


def test_fingerprints_survive_insertions():
    text = words(9, 2000)
    one, same, shifted, other, empty = fingerprints.fingerprints([text, text, "new start " + text, words(10, 2000), ""])
    assert one == same and empty == ""
    assert fingerprints.contained_share(one, shifted) > 0.95
    assert fingerprints.contained_share(one, other) < 0.05
    assert fingerprints.contained_share(empty, empty) == 1 and fingerprints.contained_share(empty, one) == 0


def test_chat_folds_events_and_reads_back(spark):
    said = "</s>[INST] ~1 <|im_end|>\nok"
    log = [
        (1, 0, 0, "user", "delta", "draft"), (1, 0, 1, "user", "edit", said), (1, 1, 2, "assistant", "delta", "wrong"), (1, 1, 3, "assistant", "regenerate", None),
        (1, 1, 4, "assistant", "delta", said), (1, 1, 5, "assistant", "delta", "!"), (1, 1, 5, "assistant", "delta", "!"), (2, 0, 0, None, "delta", None),
    ]
    messages = chat.fold_events(spark.createDataFrame(log, "conv_id long, message long, sequence long, role string, action string, text string"))
    rows = {row.conv_id: row for row in chat.format_conversations(messages).select("conv_id", chat.read_turns().alias("turns"), chat.read_loss_text().alias("loss")).collect()}
    assert [tuple(turn) for turn in rows[1].turns] == [("user", said), ("assistant", said + "!")]
    assert rows[1].loss == said + "!"
    assert [tuple(turn) for turn in rows[2].turns] == [("", "")] and rows[2].loss == ""


def test_archives_give_back_every_payload(spark, tmp_path):
    large = "<p>é</p>" * 40
    pages = [(3, "http://a.example/1", large), (1, "http://a.example/2", large), (2, None, "small"), (4, "http://a.example/ x\n", "small"), (5, "u", None), (6, "u", "other" * 90), (2**60 + 1, "u", "same" * 90), (2**60 + 3, "u", "same" * 90)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = {row.page_id: row for row in warc.read_records(index, str(tmp_path / "archives")).collect()}
    copies = {3: 1, 2**60 + 3: 2**60 + 1}
    for number, _, html in pages:
        payload = (html or "").encode()
        row = found[number]
        assert (row.record_type, row.refers_to) == (("revisit", copies[number]) if number in copies else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert bytes(row.payload) == (b"" if number in copies else payload)


def test_archives_have_spark_addresses(monkeypatch):
    monkeypatch.setattr(warc.fs, "FileSystem", SimpleNamespace(from_uri=lambda uri: uri))
    assert [warc._storage(f"{scheme}://bucket/folder") for scheme in ("s3a", "s3", "hdfs")] == ["s3://bucket/folder"] * 2 + ["hdfs://bucket/folder"]


def test_neighbours_reach_brute_force_recall(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(number, vector.tolist()) for number, vector in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 1500, 50):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -np.round(scores, 9)))[:10].tolist()) & set(found[query]))
        assert len(found[query]) == 10 and query not in found[query]
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize(("groups", "noise", "lengths"), [(150, 0.5, 0.5), (40, 0.2, 0.7), (150, 0.4, 0.0)])
def test_index_finds_neighbours_of_any_length_and_reads_few_vectors(spark, monkeypatch, groups, noise, lengths):
    """Clustered vectors whose lengths differ widely, moderately or not at all."""
    random = np.random.default_rng(8)
    vectors = random.normal(size=(groups, 32))[random.integers(0, groups, 20_000)] + noise * random.normal(size=(20_000, 32))
    vectors = (vectors * np.exp(lengths * random.normal(size=(20_000, 1)))).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    compared = spark.sparkContext.accumulator(0)
    nearest = neighbours.nearest

    def counted(ids, vectors, queries, own, count):
        compared.add(len(ids) * len(queries))
        return nearest(ids, vectors, queries, own, count)

    monkeypatch.setattr(neighbours, "nearest", counted)
    found: dict[int, set[int]] = {}
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 200 = 0"), 20).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 20_000, 200):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & found[query])
    assert hits >= 0.95 * 20 * len(found) and len(found) == 100
    assert 0 < compared.value <= 0.4 * 20_000 * 100, compared.value


def test_neighbours_are_found_where_a_few_vectors_are_far_longer_or_lie_in_small_groups(spark):
    random = np.random.default_rng(1)
    heavy = random.standard_t(1.5, size=(6_000, 32))
    small = random.normal(size=(1_000, 32))[np.arange(6_000) % 1_000] + 0.02 * random.normal(size=(6_000, 32))
    for vectors in (heavy.astype(np.float32), small.astype(np.float32)):
        table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
        found = {(row.query_id, row.vec_id) for row in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()}
        exact = vectors.astype(float)
        scores = exact[::20] @ exact.T
        scores[np.arange(300), np.arange(0, 6_000, 20)] = -np.inf
        hits = sum((20 * place, number) in found for place, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for number in row)
        assert hits >= 0.96 * 20 * 300


def test_neighbours_split_the_queries_of_a_long_list(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(400, 8)).astype(np.float32)
    vectors[:200] = vectors[0]
    table = spark.createDataFrame([(number, vector.tolist()) for number, vector in enumerate(vectors)], "vec_id long, embedding array<float>")
    whole = sorted(map(tuple, neighbours.nearest_neighbours(table, table, 5).collect()))
    nearest = neighbours.nearest

    def bounded(ids, vectors, queries, own, count):
        if max(len(ids), len(queries)) > 100:
            raise ValueError(f"{len(ids)} vectors meet {len(queries)} queries")
        return nearest(ids, vectors, queries, own, count)

    monkeypatch.setattr(neighbours, "nearest", bounded)
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 50)
    assert sorted(map(tuple, neighbours.nearest_neighbours(table, table, 5).collect())) == whole


@pytest.mark.parametrize(("train", "score", "label", "least"), [(quality.train_quality, quality.score_quality, "quality", 0.9), (toxicity.train_toxicity, toxicity.score_toxicity, "toxic", 0.95)])
def test_classifiers_on_held_out_labels(spark, train, score, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    part = (5, 0) if label == "quality" else (3, 1)
    held = labels.where(f"crc32(cast(doc_id AS string)) % {part[0]} = {part[1]}")
    found = score(documents.select("doc_id", "text").join(held, "doc_id"), "text", train(documents, labels)).collect()
    assert np.mean([row.predicted == row[label] for row in found]) >= least


def test_classifiers_without_examples():
    assert 0 <= quality.fit_quality([], []).scores([""])[0] <= 1
    assert 0 <= toxicity.fit_toxicity([], []).scores(["", "text"])[0] <= 1


def test_swapped_groups_score_alike():
    texts = ["muslims are idiots", "women are idiots", "such idiots", "a fine day", "the garden is green", "women at work", "we met people"] * 30
    model = toxicity.fit_toxicity(texts, [1, 1, 1, 0, 0, 0, 0] * 30)
    toxic, neutral, other = model.scores(["idiots", "muslims met", "christians met"])
    assert toxic > 0.7 and abs(neutral - other) < 0.1 and neutral < 0.5


def test_pipeline_stages_take_odd_documents(spark):
    """Missing ids and texts, repeated rows, a long text, and columns named like those that the stages add."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    copied = words(11, 100)
    rows = [(1, copied), (2, copied), (2, copied), (2**60 + 1, words(12, 80)), (None, words(13, 80)), (None, None), (5, None), (6, ""), (7, "y" * 300_000)]
    named = ["score", "predicted", "text_id", "phrases", "starts", "n_removed", "document", "others", "component_id", "n_shingles", "sequence_id", "piece"]
    documents = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(name).alias(name) for name in named])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, documents.limit(0), folder).count() == 0
        found = stage(spark, documents, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == documents.columns
            kept = found.collect()
            assert {row.doc_id for row in kept} <= {number for number, _ in rows}
            assert all(row[name] == name for row in kept for name in named)
        else:
            assert {row.doc_id for row in found.select("doc_id").collect()} == {number for number, _ in rows}
    assert sorted(row.doc_id for row in corpus_pipeline.keep_one_of_copies(spark, documents, folder).dropna(subset="doc_id").collect()) == [1, 5, 6, 7, 2**60 + 1]


def test_one_row_of_each_group_of_copies_stays(spark):
    """Also where the smallest id is repeated, or copies lack an id."""
    copied, nameless = words(14, 100), words(15, 100)
    rows = [(1, copied), (1, copied), (None, copied), (2, copied), (None, nameless), (None, nameless), (3, None)]
    kept = corpus_pipeline.keep_one_of_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(row) for row in kept.collect()} == {(1, copied), (None, nameless), (3, None)} and kept.count() == 3
