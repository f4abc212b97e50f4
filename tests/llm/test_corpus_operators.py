"""Corpus operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests from random syllables.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumflow.llm import (
    arrays,
    byte_pairs,
    chat_formatting,
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_files,
    token_rollups,
    toxicity,
)
from forumflow.llm.tables import saved

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `key` string, ids string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("ka le mi so tu ré né".split()) for _ in range(draw.randint(1, 4))) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join("new" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


BASE = prose(1, 300)
TEXTS = [
    BASE, BASE, edited(BASE, 60), prose(2, 300), prose(3, 40) + "\n" + BASE[200:900] + "\n" + prose(4, 40), None, "", "   \n", "one two",
    "a" * 1000, "a b " * 200, prose(5, 30_000), "Ünï\x00cödé\xa0 x\t\n y  " + prose(6, 60), prose(7, 19), "don't I'll  's\n\n'd ###,!! 123",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and very long texts, repeated rows and ids, and columns whose names operators use themselves."""
    rows = [(i, t, "en", f"host{i % 2}", None, "k", "x") for i, t in enumerate(TEXTS)] + [(0, BASE, "en", "host0", None, "k", "x"), (None, prose(8, 50), None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, rows, nothing):
    seen = Counter(b[i : i + 200] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - 199))
    expected = Counter()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        expected[doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()] += 1
    found = repeated_passages.without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, found)) == expected
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_suffixes_with_common_first_bytes_are_counted_and_not_merged(docs, monkeypatch):
    result = lambda: Counter(map(tuple, repeated_passages.without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()))

    def none_left(batches):
        for batch in batches:
            if batch.num_rows:
                raise ValueError("suffixes that should be counted are merged in one task")
            yield batch

    merged = result()
    monkeypatch.setattr(repeated_passages, "MERGED_SUFFIXES", 1, raising=False)
    monkeypatch.setattr(repeated_passages, "_merge_bucket", none_left)
    assert result() == merged


def test_loser_tree_merges_front_coded_runs():
    draw = random.Random(5)
    texts = [bytes(draw.choice(b"ab") for _ in range(12)) for _ in range(500)]
    runs = []
    for part in (texts[:200], texts[200:203], [], texts[203:]):
        part = sorted(part)
        shared = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(part, part[1:])]
        runs.append((np.array(shared, int), [t[s:] for t, s in zip(part, shared)]))
    run, index, shared = repeated_passages.merge_runs(runs, 12)
    ordered = [sorted(texts[:200]), sorted(texts[200:203]), [], sorted(texts[203:])]
    merged = [ordered[r][i] for r, i in zip(run, index)]
    assert merged == sorted(texts)
    assert shared.tolist() == [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def similarity(a: str, b: str) -> float:
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a.lower().split(), b.lower().split()))
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def test_near_duplicates_are_the_components_of_similar_texts(spark, nothing):
    texts = [prose(i // 4, 120) if i % 4 == 0 else edited(prose(i // 4, 120), 20 * (i % 4) + 17) for i in range(60)] + ["", None, "one two", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["class_key"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    label = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a and texts[j] and (a == texts[j] or similarity(a, texts[j]) >= 0.8) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    groups = lambda of: {frozenset(k for k in of if of[k] == v) for v in of.values() if v is not None}
    assert groups(found) == groups({i: None if not t else label[i] for i, t in enumerate(texts)})
    assert found[60] is None and found[61] is None
    assert near_duplicates.one_of_each_class(docs).count() == len(groups(found)) + 2
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Texts that share most of a template fall into the same buckets, but only a few of them are near copies."""
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_TEXT", 0)
    template = prose(70, 300)
    own = [template + " " + prose(71 + i, 60) for i in range(40)]
    texts = own + [own[7] + " end", own[23] + " end"]
    expected = sum(similarity(a, b) >= 0.8 for i, a in enumerate(own) for b in own[:i])
    assert expected == 0
    found = {r["doc_id"]: r["class_key"] for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found[7] == found[40] and found[23] == found[41] and len(set(found.values())) == 40


def test_signatures_estimate_weighted_similarity():
    values = np.arange(400, dtype=np.uint64)
    weight_a, weight_b = np.repeat([1, 3], 200), np.repeat([2, 3], 200)
    rows = np.concatenate([np.zeros(weight_a.sum(), int), np.ones(weight_b.sum(), int)])
    both = np.concatenate([np.repeat(values, weight_a), np.repeat(values, weight_b)])
    times = near_duplicates.signatures(rows, arrays.mix(both), 2, 4096)
    assert abs((times[0] == times[1]).mean() - 0.8) < 0.03  # (200 + 600) / (400 + 600)


def test_quality_counts_equal_brute_force(docs, rows, nothing):
    white = " \t\n\r\x0b\x0c"
    expected = Counter()
    for doc_id, text in rows:
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeat = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(white)]
        failed = len(words) < 20 or 100 * len(repeat) > 30 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeat), failed] += 1
    found = quality_rules.quality_verdicts(docs).drop("kept", "words_left").collect()
    assert Counter(map(tuple, found)) == expected
    assert quality_rules.quality_verdicts(nothing).count() == 0


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    footer = prose(9, 30)
    texts = [prose(100 + i, 60) + "\n" + footer.upper() for i in range(30)] + [footer + "\n" + f"only {i}" for i in range(3)]
    docs = spark.createDataFrame([(i, t, "en", "h", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {r["doc_id"]: r["text"] for r in quality_rules.cleaned(docs).collect()}
    assert set(kept) == set(range(30))
    assert all(text == texts[i].split("\n")[0] for i, text in kept.items())


def test_one_of_many_near_copies_survives_the_rules_and_the_deduplication(spark):
    page = [prose(200 + i, 12) for i in range(30)]
    texts = ["\n".join([*page, f"copy number {prose(300 + i, 3)}"]) for i in range(50)] + [prose(400 + i, 60) for i in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "h", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = saved(quality_rules.cleaned(docs))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == dict(enumerate(texts))
    assert {r["doc_id"] for r in near_duplicates.one_of_each_class(kept).collect()} == {0, *range(50, 60)}


def test_decontamination_equals_exact_containment(spark, docs, nothing):
    items = [(1, " ".join(BASE.split()[50:80])), (2, prose(50, 20)), (3, "too short"), (4, None), (5, " ".join(TEXTS[11].split()[20_000:20_040]).upper()), (5, None)]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(docs, bench).collect()}
    cut = lambda t: {tuple(w[i : i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    expected = {(d, i) for d, t in ((r["doc_id"], r["text"]) for r in docs.collect()) for i, x in items if cut(x) and len(cut(x) & cut(t)) >= 0.8 * len(cut(x))}
    assert found == expected and (5 in {i for _, i in found})
    assert decontamination.contaminated_documents(nothing, bench).count() == 0


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, nothing):
    tokens = byte_pairs.read_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = byte_pairs.decoded(byte_pairs.encoded(docs.withColumn("original", F.col("text")), tokens), tokens).collect()
    for r in found:
        assert r["ids"] == library.encode_ordinary(r["original"] or "")
        assert bytes(r["bytes"]).decode() == (r["original"] or "")
    assert len(found) == docs.count() and byte_pairs.encoded(nothing, tokens).count() == 0


def test_chunks_split_like_the_whole_text():
    draw = random.Random(9)
    split = regex.compile(byte_pairs.PATTERN).findall
    parts = ["a", "é", "'s", "7", "!", "語", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u200b", "\u2028", "\u202f", "\u205f", "\u3000"]
    texts = ["a\n\n\u3000b", *("".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(5000))]
    buffer, offsets = arrays.text_buffer(pa.array(texts))
    chunks = [bytes(buffer[a:b]).decode() for a, b in zip(*arrays.chunk_spans(buffer, offsets))]
    assert [p for c in chunks for p in split(c)] == [p for t in texts for p in split(t)]


def test_wide_blanks_after_line_feeds_give_the_tokens_of_the_library(spark):
    tokens = byte_pairs.read_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["a\n\n\u3000b\n\n\u3000c", "a  \xa0b", "\u3000 \n\n\xa0 \u2003x \u3000"]
    docs = spark.createDataFrame([(i, t, "en", "h") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    expected = {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["ids"] for r in byte_pairs.encoded(docs, tokens).collect()} == expected
    counts = token_rollups.token_counts(docs, token_rollups.default_rank_files()).where("tokenizer = 'byte_bpe_50k'").collect()
    assert {r["doc_id"]: r["tokens"] for r in counts} == {i: len(ids) for i, ids in expected.items()}


def test_merge_replay_follows_ranks_that_later_merges_undercut():
    tokens = [bytes([b]) for b in range(256)] + [b"ba", b"aba", b"ab", b"abab", b"aa", b"aaaa"]
    library = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(3)
    pieces = ["".join(draw.choice("abc") for _ in range(draw.randint(1, 14))) for _ in range(400)]
    offsets, ids = byte_pairs.MergeReplay(tokens).encode([p.encode() for p in pieces])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode_ordinary(p) for p in pieces]


def test_token_files_round_trip(docs, rows, nothing, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = token_files.round_trip(docs, path, str(tmp_path / "files")).orderBy("start").collect()
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == expected
    assert [r["start"] for r in found] == np.cumsum([0] + [len(r["ids"]) // 4 for r in found])[:-1].tolist()
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert ids == sorted(ids)
    assert token_files.round_trip(nothing, path, str(tmp_path / "none")).count() == 0


def test_strings_of_special_tokens_get_their_ids(spark, tmp_path):
    # Made-up texts with control strings.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["One<|endoftext|>Two words", "plain words", "<|endoftext|>", None, "<|ENDOFTEXT|> x<|startoftext|><|endoftext|>y", "", "<|endoftext", "last one"]
    found = token_files.round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1), path, str(tmp_path / "files"))
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in found.collect()} == expected


def test_decoding_can_start_at_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 400_000) % 5000
    coder = token_files.Coder(token_files.frequency_table(np.bincount(ids, minlength=5000)))
    stream, states, places = coder.encode(ids)
    assert len(places) > 2 and stream.nbytes < 2 * len(ids)
    parts = [coder.decode(stream, states, places, len(ids), c, 1) for c in range(len(places))]
    assert (np.concatenate(parts) == ids).all() and (coder.decode(stream, states, places, len(ids)) == ids).all()


def test_chat_texts_read_back_exactly(spark):
    # Made-up turns: control strings of several templates, some escaped already.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"<\|im_end|> <\\/s> \<s>", "<<SYS>> <<</SYS>> $1", "", None]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, "assistant", "first"), (None, None, None, "x"), (None, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in chat_formatting.with_digests(chat_formatting.formatted(df)).collect()}
    stream = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:6])
    loss = "".join(t or "" for _, _, r, t in turns[:6] if r == "assistant")
    assert found[1]["turns_sha256"] == hashlib.sha256(stream.encode()).hexdigest()
    assert (found[1]["loss_sha256"], found[1]["loss_chars"]) == (hashlib.sha256(loss.encode()).hexdigest(), len(loss))
    assert {k: (r["n_turns"], r["valid"]) for k, r in found.items()} == {1: (6, True), 2: (1, False), None: (2, False)}
    assert chat_formatting.formatted(df.limit(0)).count() == 0


def test_replayed_batches_change_no_totals(spark, docs, tmp_path):
    counts = token_rollups.token_counts(docs, token_rollups.default_rank_files()).cache()
    rollups = token_rollups.Rollups(spark, str(tmp_path))
    assert rollups.commit("1", token_rollups.inserts(counts)) and not rollups.commit("1", token_rollups.inserts(counts))
    total = lambda: rollups.totals().where("tokenizer = 'byte_bpe_50k'").agg(F.sum("documents"), F.sum("tokens")).first()
    tokens = byte_pairs.read_ranks()
    assert tuple(total()) == tuple(byte_pairs.encoded(docs, tokens).agg(F.count(F.lit(1)), F.sum(F.size("ids"))).first())
    rollups.commit("2", token_rollups.revisions(counts, counts.withColumn("tokens", F.lit(1))))
    assert tuple(total()) == (docs.count(), docs.count())
    rollups.commit("3", token_rollups.deletes(counts.withColumn("tokens", F.lit(1))))
    assert rollups.totals().count() == 0


def test_sums_of_a_batch_are_not_gathered_in_one_task(spark, tmp_path):
    changes = spark.range(1000).select(F.col("id").cast("string").alias("source"), F.lit("en").alias("lang"), F.lit("t").alias("tokenizer"), F.lit(1).alias("documents"), F.lit(2).alias("tokens"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_rollups.Rollups(spark, str(tmp_path)).commit("1", changes)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("batch=1/*.parquet"))) > 1


@pytest.mark.parametrize("module, owner, label", [(quality_classifier, quality_classifier.ByteNetwork, "quality"), (toxicity, toxicity, "toxic")])
def test_a_text_too_long_for_the_sample_leaves_the_others_in(spark, monkeypatch, module, owner, label):
    seen, fit = [], owner.fit

    def noted(*args, **options):
        seen.extend(next(a for a in args if isinstance(a, list)))
        return fit(*args, **options)

    monkeypatch.setattr(owner, "fit", noted)
    monkeypatch.setattr(module, "SAMPLE_BYTES", 5000)
    texts = [prose(500 + i, 10) if i else prose(500, 5000) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    module.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias(label)))
    assert sorted(seen) == sorted(t.encode() for t in texts[1:])


def test_quality_network_on_held_out_texts():
    good = [prose(i, 80) for i in range(300)]
    bad = [" ".join(w + "$$$" for w in prose(1000 + i, 80).split()) if i % 2 else " ".join(w for w in prose(1000 + i, 8).split() for _ in range(12)) for i in range(300)]
    texts, labels = [t.encode() for t in good[:200] + bad[:200]], np.repeat([1.0, 0.0], 200)
    network = quality_classifier.ByteNetwork().fit(texts, labels, steps=60)
    joined = "".join(good[200:] + bad[200:] + [""]).encode()
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for t in good[200:] + bad[200:] + [""]])])
    score = network.probability(network.pooled(quality_classifier.symbols(np.frombuffer(joined, np.uint8)), offsets)[0])
    assert (score[:100] > 0.5).mean() > 0.95 and (score[100:200] < 0.5).mean() > 0.95 and 0 <= score[200] <= 1


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults in one base form and with endings.
    def text(i, bad):
        words = prose(i, 80).split()
        for k in range(bad):
            words[7 * k + i % 7] = random.Random(i + k).choice(["grumpf", "zworkel", "zworkelig"])
        return " ".join(words)

    labels = np.array([i % 3 == 0 for i in range(600)], int)
    texts = [text(i, (2 + i % 7) * int(labels[i])) for i in range(600)]
    model = toxicity.fit([t.encode() for t in texts[:400]], labels[:400])
    assert (np.diff(model.thresholds) > 0).all()
    docs = spark.createDataFrame([*enumerate(texts[400:]), (900, None), (901, "")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in toxicity.graded(docs, model).collect()}
    assert np.mean([found[i]["toxic"] == bool(labels[400 + i]) for i in range(200)]) > 0.97
    assert found[900]["grade"] == found[901]["grade"] == 0
