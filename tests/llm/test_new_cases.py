"""Texts and tables that are hard on single steps. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forumflow.llm import byte_pairs, decontamination, merkle, near_duplicates, packing, prefix_tree, quality_classifier, quality_rules, repeated_passages, token_rollups
from forumflow.llm.tables import ranked, saved

from .test_corpus_operators import BASE, SCHEMA, TEXTS, docs, edited, nothing, prose, rows


def test_a_batch_of_short_texts_has_no_signatures(spark):
    short = spark.createDataFrame([(i, "one two", None, None, None, None, None) for i in range(3)], SCHEMA).coalesce(1)
    assert {bytes(r["class_key"]) for r in near_duplicates.near_duplicate_classes(short).collect()} == {hashlib.md5(b"one two").digest()}
    assert quality_rules.quality_verdicts(short).where("kept").count() == 0


def test_quality_scores_depend_on_the_text_alone(spark):
    network = quality_classifier.ByteNetwork(3)
    texts = [prose(i, 12) for i in range(60)] + ["ab" * 40, "ab" * 9, "", "x"]
    frame = lambda order: spark.createDataFrame([(i, texts[i]) for i in order], "doc_id bigint, text string").coalesce(1)
    scores = [{r["doc_id"]: r["score"] for r in quality_classifier.scored(frame(o), network).collect()} for o in (range(64), reversed(range(64)))]

    def plain(text: str) -> float:
        data = text.encode()
        coded = [b + 256 * any(i - 7 - lag >= 0 and all(data[j] == data[j - lag] for j in range(i - 7, i + 1)) for lag in range(2, 41)) for i, b in enumerate(data)]
        embedding, filters, bias, weight, last = network.weights
        best = np.full(quality_classifier.FILTERS, -np.inf)
        for start in range(0, max(1, len(data) - quality_classifier.STRIDE), quality_classifier.STRIDE):
            chunk = coded[start : start + quality_classifier.CHUNK]
            best = np.maximum(best, sum((embedding[v] @ filters[place] for place, v in enumerate(chunk)), np.zeros(quality_classifier.FILTERS)))
        return float(1 / (1 + np.exp(-(np.tanh(best + bias) @ weight + last[0]))))

    for i, text in enumerate(texts):
        assert scores[0][i] == pytest.approx(scores[1][i], abs=1e-6)
        assert scores[0][i] == pytest.approx(plain(text), abs=1e-4), text


def test_only_committed_batches_count(spark, tmp_path):
    rollups = token_rollups.Rollups(spark, str(tmp_path))
    assert rollups.totals().count() == 0
    counts = spark.createDataFrame([("s", "en", "v", 10)], "source string, lang string, tokenizer string, tokens bigint")
    rollups.commit("a", token_rollups.inserts(counts))
    rollups.commit("b", token_rollups.inserts(counts))
    os.remove(tmp_path / "batch=b" / "_SUCCESS")
    assert [tuple(r) for r in rollups.totals().collect()] == [("s", "en", "v", 1, 10)]
    assert rollups.commit("b", token_rollups.inserts(counts)) and rollups.totals().first()["tokens"] == 20


def test_long_runs_of_one_character_encode_like_the_library():
    tokens = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(4)
    pieces = [c * n for c in "-= a." for n in (1, 2, 3, 7, 1001)] + ["".join(draw.choice("ab-=") for _ in range(500)) for _ in range(20)]
    offsets, ids = byte_pairs.merge_replay(tuple(tokens)).encode([p.encode() for p in pieces])
    for i, piece in enumerate(pieces):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library._core_bpe.encode_single_piece(piece.encode())
    start = time.time()
    byte_pairs.merge_replay(tuple(tokens)).encode([b"-" * 1_000_000])
    assert time.time() - start < 20


def test_short_and_unspaced_items_are_found(spark):
    # Made-up test items: one of two words, one sentence without spaces, one single word.
    items = spark.createDataFrame([(1, "Purple umbrella!"), (2, "今天天气很好我们去公园"), (3, "the")], "item_id bigint, text string")
    texts = ["see the purple  umbrella there", "purple and umbrella", "他说今天天气很好我们去公园散步", "今天我们去公园", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.contaminated_documents(rows, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (2, 2)]


def test_ranks_are_dense_in_groups_of_any_size(spark):
    pairs = [(None if g == 3 else f"g{g}", n) for g in range(5) for n in range(1 if g == 4 else 300)] + [("g0", 7)] * 3
    found = ranked(spark.createDataFrame(pairs, "g string, n int").repartition(7), "g", [F.col("n")]).collect()
    groups = defaultdict(list)
    for r in found:
        groups[r["g"]].append((r["rank"], r["n"], r["total"]))
    assert sum(map(len, groups.values())) == len(pairs)
    for members in groups.values():
        members.sort()
        assert [m[0] for m in members] == list(range(len(members))) and [m[1] for m in members] == sorted(m[1] for m in members)
        assert {m[2] for m in members} == {len(members)}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_every_path_leads_from_its_leaf_to_the_root(spark, docs, nothing):
    many = spark.range(300).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "'en' AS lang", "'big' AS source", "id AS n_chars")
    table = docs.select("doc_id", "text", "lang", "source", "n_chars").unionByName(many)
    leaves = table.select("doc_id", "source", merkle.leaf().alias("leaf"))
    found = merkle.manifest(leaves).select("row.*", "subroot", "root", "path", merkle.folded("row.leaf", "path").alias("folded"), merkle.folded(F.lit("0"), "path").alias("wrong")).collect()

    def top(nodes: list[str]) -> str:
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        return nodes[0]

    sources = defaultdict(list)
    for r in leaves.collect():
        sources[r["source"]].append((r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"]))
    subroots = {s: top([x[2] for x in sorted(v)]) for s, v in sources.items()}
    root = top([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    assert len(found) == table.count()
    assert all(r["subroot"] == subroots[r["source"]] and r["root"] == r["folded"] == root != r["wrong"] for r in found)
    assert merkle.manifest(nothing.select("doc_id", "source", merkle.leaf().alias("leaf"))).count() == 0


def test_prefix_tree_equals_a_plain_trie(spark, monkeypatch):
    # Small bands, so that even this tree is cut into shards.
    monkeypatch.setattr(prefix_tree, "BAND", 3)
    draw = random.Random(9)
    talks = {c: [(t, draw.choice(["user", None]), draw.choice(["a", "é", "", None])) for t in range(draw.randint(1, 6))] for c in range(-20, 150)}
    talks |= {c: [(t, "user", "x") for t in range(60)] for c in range(200, 230)}
    turns = spark.createDataFrame([(c, None if t == 0 else t, r, x, 1) for c, talk in talks.items() for t, r, x in talk] + [(None, 1, "user", "x", 1)], "conv_id long, turn int, role string, text string, node int")
    talks |= {500: [], 501: []}
    members, ends = defaultdict(list), defaultdict(list)
    for c, talk in sorted(talks.items()):
        path = tuple((r or "", x or "") for _, r, x in talk)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    expected = Counter()
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = sum(len(m) == len(node) + 1 for m in below)
        leaves = sum(not any(n[: len(m)] == m and len(n) == len(m) + 1 for n in below) for m in below)
        tokens = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        parent = members[node[:-1]][0] if node else None
        expected[own[0], len(node), parent, len(own), children, leaves, tokens, digest(",".join(map(str, ends[node])))] += 1
    named = spark.createDataFrame([(500,), (501,), (3,)], "conv_id long")
    assert Counter(map(tuple, prefix_tree.prefix_tree(turns, named).collect())) == expected
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def test_slots_are_a_perfect_hash_that_knows_its_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    table = prefix_tree.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert set(table.slots(keys[4000:])) == {-1}
    with pytest.raises(ValueError):
        prefix_tree.SlotTable(keys[[0, 0]])


def test_counts_are_packed_as_one_by_one():
    for seed in range(60):
        draw = random.Random(seed)
        capacity = draw.choice([10, 37, 2048])
        counts = {n: draw.randint(1, 200) for n in draw.sample(range(1, capacity + 1), min(capacity, 25))}
        free: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                room = min((f for f in free if f >= length), default=None)
                if room is None:
                    free.append(capacity - length)
                else:
                    free[free.index(room)] -= length
        used = defaultdict(list)
        for length, first, last, sequence, each, offset in packing.best_fit(counts, capacity):
            for k in range(last - first + 1):
                used[sequence + k // each].append((offset + k % each * length, length))
        assert len(used) == len(free)
        for places in used.values():
            places.sort()
            assert [p[0] for p in places] == [sum(p[1] for p in places[:i]) for i in range(len(places))] and sum(p[1] for p in places) <= capacity


def test_packed_sequences_hold_every_document_once(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = lambda frame: saved(packing.pieces(frame, path, 512).withColumn("length", (F.octet_length("ids") / 4).cast("bigint")))
    placed = saved(packing.packed(pieces(docs), 512))
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], np.uint32) for r in packing.sequences(placed).collect()}
    texts = defaultdict(list)
    for r in placed.collect():
        ids = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert ids.tobytes() == bytes(r["ids"]) and r["start"] == 512 * r["piece"]
        texts[r["doc_id"], r["piece"]].append(ids.tolist())
    tokenizer = Tokenizer.from_file(path)
    expected = defaultdict(list)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for i in range(0, len(ids), 512):
            expected[doc_id, i // 512].append(ids[i : i + 512])
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in expected.items()}
    assert packing.packed(pieces(nothing), 512).count() == 0


def test_stages_keep_clashing_columns_and_clean_documents(spark, tmp_path):
    benchmark = prose(50, 40)
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    passage = prose(51, 80)
    texts = {1: BASE, 2: BASE, 3: edited(BASE, 60), 4: prose(52, 200), 5: prose(53, 90) + " " + passage, 6: passage + " " + prose(54, 90), 7: prose(55, 90) + " " + benchmark, 8: None, 9: "", 10: "too short"}
    clashing = ["key", "content", "host", "common", "row", "_key", "of", "text_key", "rank"]
    table = spark.createDataFrame([(i, t, "en", "s", len(t or ""), *clashing) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in clashing))
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        columns, table = table.columns, saved(stage(spark, table, str(tmp_path)))
        kept.append(sorted(r["doc_id"] for r in table.select("doc_id").collect()))
        if len(kept) < 5:
            assert table.columns == columns and {tuple(r) for r in table.select(*clashing).collect()} == {tuple(clashing)}
        if len(kept) == 3:
            left = {r["doc_id"]: r["text"] for r in table.collect()}
            assert left[4] == texts[4] and passage[5:-5] not in left[5] and passage[5:-5] not in left[6] and left[7] == texts[7]
    assert kept == [[1, 2, 3, 4, 5, 6, 7], [1, 4, 5, 6, 7], [1, 4, 5, 6, 7], [1, 4, 5, 6], [1, 4, 5, 6]]
    decoded = {r["doc_id"]: r["decoded_sha256"] for r in table.collect()}
    assert decoded[4] == hashlib.sha256(texts[4].encode()).hexdigest()


def test_a_long_run_of_one_character_is_one_repeat(spark):
    frame = spark.createDataFrame([(1, "=" * 400_000), (2, prose(60, 100))], "doc_id bigint, text string")
    found = {r[0]: r[1] for r in repeated_passages.without_repeats(frame).select("row.doc_id", "n_removed").collect()}
    assert found == {1: 400_000, 2: 0}


def test_texts_are_not_encoded_and_decoded_by_two_processes_at_once(spark):
    rows = [(1, "en", "a", "Some words, written twice. Some words."), (2, "en", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string")
    found = corpus_pipeline.encode_texts(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    same = {r["doc_id"]: r["decoded_sha256"] for r in found.collect()}
    assert same == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, _, _, text in rows}


def test_near_copies_are_matched_with_their_buckets_once(spark, monkeypatch):
    """A text is in many buckets of a large group of near copies, so each join on buckets makes many rows of it."""
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_TEXT", 0)
    plans, saved = [], near_duplicates.saved
    monkeypatch.setattr(near_duplicates, "saved", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or saved(df))
    # Made-up texts for the test: each has one word of its own.
    text = " ".join(f"word{i * i % 1009}" for i in range(400))
    docs = spark.createDataFrame([(i, f"{text} own{i}") for i in range(30)], "doc_id bigint, text string")
    assert len({bytes(r["class_key"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}) == 1
    assert sum(len(re.findall(r"Join Inner, \(bucket", plan)) for plan in plans) == 1
