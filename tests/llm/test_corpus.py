"""Corpus operators against brute force, on small tables that hold odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from lastmile.llm import (chat, copies, language_model, mixing, near_copies, pieces, quality, repeats, secrets,
                          toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, _block int"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made-up texts: nulls, empties, copies, near copies, repeated rows and ids, one long text.
TEXTS = [(i, prose(i)) for i in range(30)]
TEXTS += [(30, prose(1)), (31, prose(1).replace(" ", "\n")), (32, prose(2) + " end"), (33, prose(2)[5:]), (33, prose(2)[5:]),
          (None, None), (34, None), (35, ""), (36, " \t\n"), (37, "one"), (37, "two words"), (None, prose(3)),
          (38, "For " * 900), (39, prose(99, 9000)), (40, prose(50, 60) + prose(4) + prose(51, 60)), (41, "é▁😀\x00 ü  \n\n x")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", 1, "clash", k) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def keyed(rows) -> Counter:
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("together", [20_000, 2])
def test_repeats(docs, monkeypatch, together):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", together)
    raw = [(i, (t or "").encode()) for i, t in TEXTS]
    n = repeats.LENGTH
    seen = Counter(t[k:k + n] for _, t in raw for k in range(len(t) - n + 1))
    want = Counter()
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - n + 1):
            gone[k:k + n] |= seen[t[k:k + n]] > 1
        want[i, len(t), int(gone.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    got = repeats.remove_repeats(docs).collect()
    assert keyed((r.doc_id, r.n_bytes, sum(s["end"] - s["start"] for s in r.spans), r.kept_sha256) for r in got) == want


def test_repeats_keep_first(docs):
    got = {r.doc_id: r for r in repeats.remove_repeats(docs.filter("doc_id in (1, 30)"), keep_first=True).collect()}
    assert got[1].spans == [] and got[1].kept is None
    assert got[30].kept == b""


def test_pieces_restore_every_text(docs):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.encode_documents(docs, model_file).collect()
    assert len(rows) == len(TEXTS) and all(r.restored for r in rows)
    with open(model_file, "rb") as f:
        model = pieces.PieceModel(f.read())
    words = ["▁the", "▁" + "xyzzy" * 5, "日本語", "▁▁▁a", "é"]
    assert [w.tolist() for w in model.best_words(words)] == [[i for c in model.best_path(w) for i in c] for w in words]
    endless = "ab" * 2000
    assert len(list(model.best_path(endless))) > 1      # ids are given out before the end


def test_unigram_pieces_equal_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("▁a", -2.5, 1), ("a", -3.1, 1), ("b", -3.2, 1), ("ab", -4.05, 1),
                               ("ba", -4.3, 1), ("aba", -5.2, 1), ("▁ab", -5.9, 1), ("bab", -7.7, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ["ab", "abab babba", "aaab  ba", "bababababab"]
    assert [i.tolist() for i in pieces.PieceModel(proto.SerializeToString()).encode(texts)] == library.encode(texts)


def test_secrets(spark):
    # Credentials made up for the test.
    texts = ["é token = abcdefg; SECRET='ab' secret=token: abcdefgh 😀PassWord:xxxxxxx AKIA" + "B" * 20 + " " + "a1" * 15,
             None, "", "api-key=xxxxxxx api_key=xxxxxxx", "password=" * 3, "-----BEGIN RSA PRIVATE KEY-----"]
    rules = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in got:
        want = sorted((m.start(), kind, m.end()) for kind, pattern, group, least in rules
                      for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[group]) >= least)
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind != "private_key"] == want
    assert [s.kind for r in got if r.doc_id == 5 for s in r.spans] == ["private_key"]


def test_mix_comes_near_its_targets(docs, empty):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(TEXTS)
    assert all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert sum({r.target for r in rows}) == pytest.approx(sum(r.size for r in rows))
    assert keyed(rows) == keyed(mixing.mix_report(docs.repartition(5)).collect())
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_report(empty).count() == 0


def test_split_quotas_loses_nothing():
    quotas = np.array([100, 7, 0, 31])
    shards = mixing.split_quotas(quotas, 5, np.random.default_rng(1))
    assert shards.shape == (5, 4) and (shards.sum(axis=0) == quotas).all() and (shards >= 0).all()


def test_toxicity_on_unseen_texts(spark, docs):
    # Insults stand for toxic texts made up for the test.
    rows = [(i, prose(1000 + i) + (" you moron " if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table.filter("doc_id >= 400"), model).collect()}
    assert np.mean([(s >= 0.5) == (i % 4 == 0) for i, s in scores.items()]) > 0.95
    assert toxicity.score_toxicity(docs, model).filter("score between 0 and 1").count() == len(TEXTS)


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    odd = ["\\### Assistant: </turn> ok", "</turn>\n### a: b\\", "\\", "", None, "plain"]
    rows = [(c, t, role, odd[(c + t) % 6]) for c in range(6) for t, role in enumerate(["user", "assistant", None, "a: b\n"])]
    rows += [(None, None, "assistant", ": </turn>\n"), (1, 1, "assistant", odd[2])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.conversation_digest(chat.format_conversations(table)).collect():
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        loss = "".join(x[3] for x in own if x[2] == "assistant")
        assert r.restored and r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_quality(spark, docs, empty):
    good = [(i, prose(i, 100 + i % 50), "en", "s") for i in range(300)]
    bad = [(1000 + i, " ".join(w + "$$$%%%###" for w in prose(i).split()), "en", "s") for i in range(10)]
    rows = quality.judge_quality(spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.kept for r in rows if r.doc_id >= 1000)
    assert np.mean([r.kept for r in rows if r.doc_id < 300]) > 0.98
    by_id = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert len(by_id) and by_id[34].n_words == 0 and not by_id[34].kept
    assert (by_id[38].n_words, by_id[38].n_repeat_words, by_id[38].base_failed) == (900, 900, True)
    assert quality.judge_quality(empty).count() == 0
    assert quality.text_stats("a b c\na b c\n\nx|y")[:5] == (7, 9, 1, 1, 6)


def test_quality_judges_small_sources_by_language(spark):
    """Made-up texts: a language in capitals, whose sources are small, among many others."""
    rows = [(i, prose(i), "aa", f"s{i % 10}") for i in range(900)]
    rows += [(i, prose(i).upper(), "bb", f"s{i % 2}") for i in range(900, 1020)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge_quality(table).filter("kept").collect()}
    assert len([i for i in range(900, 1020) if i in kept]) > 110


def test_quality_pools_do_not_depend_on_the_corpus_size(spark):
    sizes = [("a1", "a", 10 ** 9), ("a2", "a", 2000), ("a3", "a", 5), ("b1", "b", 60), ("b2", "b", 60), ("c1", "c", 5)]
    found = quality.pools(spark.createDataFrame(sizes, "group string, language string, count long")).collect()
    assert dict(found) == {"a1": "a1", "a2": "a2", "a3": "a1", "b1": "all b", "b2": "all b", "c1": "other"}


def test_exact_copies(docs):
    norm = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in TEXTS]
    want = Counter()
    for (i, t), n in zip(TEXTS, norm):
        group = [(-len(u or ""), j is None, j or 0) for (j, u), m in zip(TEXTS, norm) if m == n]
        least = min(group)
        keep = None if least[1] else least[2]
        want[i, keep, len(group), keep == i and -least[0] == len(t or ""), hashlib.sha256(n.encode()).hexdigest()] += 1
    got = copies.copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert keyed(got) == want
    assert copies.drop_copies(docs).count() == len(set(norm))


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, empty, size):
    sets = [set(near_copies.shingle_set(t, size).tolist()) for _, t in TEXTS]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    want = Counter()
    for k, (i, _) in enumerate(TEXTS):
        ids = [TEXTS[j][0] for j in range(len(sets)) if root[j] == root[k] and TEXTS[j][0] is not None]
        want[i, len(sets[k]), min(ids) if sets[k] else i] += 1
    got = near_copies.near_copies(docs, size).select("doc_id", "n_shingles", "component_id").collect()
    assert keyed(got) == want
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_of_a_crowded_original(spark, monkeypatch):
    """Versions that are near their original only, and many more than a row has neighbours."""
    monkeypatch.setattr(near_copies, "SKETCH_BLOCK", 300)
    monkeypatch.setattr(near_copies, "SET_BLOCK", 200)
    words = [f"o{i}" for i in range(400)]
    rows = [(0, " ".join(words))]
    for i in range(1, 1500):        # made-up edits: eight words replaced
        edits = dict.fromkeys(np.random.default_rng(i).choice(400, 8, replace=False).tolist(), f"v{i}")
        rows.append((i, " ".join(edits.get(k, w) for k, w in enumerate(words))))
    sets = [set(near_copies.shingle_set(t, 5).tolist()) for _, t in rows]
    near = [len(sets[0] & s) >= 0.8 * len(sets[0] | s) for s in sets]
    assert all(near)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.component_id for r in near_copies.near_copies(table).collect()} == {0}


def test_language_model(docs, empty):
    training = docs.filter("doc_id % 3 != 0")
    model = language_model.LanguageModel(training)
    assert np.allclose((10.0 ** model.tree.logs.astype(float)).sum(axis=1), 1, atol=1e-4)
    counts = Counter()
    for i, t in TEXTS:
        if i is not None and i % 3:
            counts.update([*(t or "").encode().lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    want = Counter()
    for i, t in TEXTS:
        tokens = [*(t or "").encode().lower().split(), None]
        want[i, len(tokens), sum(counts[w] > 0 for w in tokens), round(sum(np.log10((counts[w] + 1) / total) for w in tokens), 4)] += 1
    rows = language_model.score_texts(docs, model).collect()
    assert keyed((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert all(r.score <= 0 for r in rows)
    assert language_model.score_texts(docs, language_model.LanguageModel(empty)).count() == len(TEXTS)


def tree_scores(training: list[str], texts: list[str]) -> list[float]:
    """Context-tree weighting over all contexts, node by node."""
    depth, tally, longer, share = language_model.DEPTH, {}, Counter(), {}

    def steps(text: str):
        raw = bytes(depth) + text.encode()
        return ((raw[i - depth:i], raw[i]) for i in range(depth, len(raw)))

    for (context, byte), n in Counter(s for t in training for s in steps(t)).items():
        for d in range(depth + 1):
            for level in range(8):
                node = context[depth - d:], 1 << level | byte >> 8 - level
                tally.setdefault(node, [0, 0])[byte >> 7 - level & 1] += n
    for node in sorted(tally, key=lambda x: -len(x[0])):
        a, b = tally[node]
        block = weighted = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(node[0]) < depth:
            weighted = np.logaddexp(block, longer[node]) - math.log(2)
            share[node] = math.exp(block - math.log(2) - weighted)
        if node[0]:
            longer[node[0][1:], node[1]] += weighted

    def one(context: bytes, node: int) -> float:
        p = 0.0
        for d in range(depth, -1, -1):
            a, b = tally.get((context[depth - d:], node), (0, 0))
            part = 1.0 if d == depth else share.get((context[depth - d:], node), 0.5)
            p = part * (b + 0.5) / (a + b + 1) + (1 - part) * p
        return p

    return [sum(math.log10(abs(1 - (byte >> 7 - level & 1) - one(context, 1 << level | byte >> 8 - level)))
                for context, byte in steps(t) for level in range(8)) for t in texts]


@pytest.mark.parametrize("share", [2.0 ** -22, 2.0 ** -8])
def test_language_model_weighs_rare_contexts(spark, monkeypatch, share):
    """Made-up texts with more bytes than a tree of 65,536 frequent contexts would need; most contexts are rare."""
    monkeypatch.setattr(language_model, "GRAM_SHARE", share)
    monkeypatch.setattr(language_model, "BRANCH_ROWS", 500)
    letters = np.random.default_rng(5).choice(list("abcdefgh é"), 80_000)
    training = ["".join(letters[i:i + 2_000]) for i in range(0, 80_000, 2_000)]
    texts = [training[3], training[7][:300] + "new: xyz", "é", "", "zzzz\x7fzz"]
    model = language_model.LanguageModel(spark.createDataFrame([(t,) for t in training], "text string").repartition(3))
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert [r.score for r in sorted(rows, key=lambda r: r.doc_id)] == pytest.approx(tree_scores(training, texts), rel=1e-6)
