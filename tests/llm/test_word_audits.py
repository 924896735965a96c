"""Source differences, token alignments and toxic passages against brute force and held-out labels."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldgate.llm import alignment, divergence, toxicity

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def audit_by_hand(rows, least, top):
    """All shares of all terms, from (lang, source, text) rows."""
    held, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        held[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    out = []
    for lang in {key[0] for key in used}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = [s for x, s in used if x == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        by_source = {s: shares(used[lang, s]) for s in sources}
        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        for s, own in by_source.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), o) for o, other in by_source.items() if o != s]
            terms = [(own[t] - whole[t], t) for t in kept if used[lang, s][t] and own[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < top]
    return sorted(out)


def test_source_audit_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Éa", "éa", "b", "B", "cc", "d1d", "日本", "x" * 300, "zebra", "the"]
    rows = [(rng.choice(["en", "EN", None]), rng.choice(["s1", "s2", "s3", "", None]), " ".join(rng.choices(words, k=rng.randrange(9)))) for _ in range(300)]
    rows += [("en", "empty", None), ("one", "alone", "a b"), ("few", "s1", "a"), ("few", "s2", ""), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, slot int, term string")
    want = audit_by_hand(rows, 20, 3)
    assert sorted(map(tuple, divergence.audit_sources(docs, min_documents=20, top_terms=3).collect())) == want
    for name, small in (("SHARD_TERMS", 2), ("PASS_TERMS", 3), ("HELD_WORDS", 5), ("HELD_SLOTS", 4), ("BLOCK_CELLS", 8), ("STRIPE_SOURCES", 2)):
        monkeypatch.setattr(divergence, name, small)  # many shards, passes, blocks and partial counts
    assert sorted(map(tuple, divergence.audit_sources(docs, min_documents=20, top_terms=3).collect())) == want
    assert divergence.audit_sources(docs.limit(0)).collect() == []


def test_equal_hashes_are_told_apart_by_the_stored_terms():
    import numpy as np

    levels, order, over = divergence.build_levels(np.array([5, 9, 5, 7, 8], np.uint64))
    assert sorted(order.tolist()) == [0, 1, 2, 3, 4] and order[-2:].tolist() == over.tolist() == [0, 2]
    assert sum(int(x.sum()) for x in levels) == 3


def align_by_hand(texts):
    """Token ends compared byte by byte, with both libraries on whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def spell(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    rows, held = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes, b_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a], [spell(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows.append((0, 0, [], []))
            continue
        a_owner = [i for i, t in enumerate(a_bytes) for _ in t]
        b_owner = [i for i, t in enumerate(b_bytes) for _ in t]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(a_owner, b_owner)))]
        groups, start = [], 0
        for at in range(1, len(a_owner) + 1):
            if at == len(a_owner) or (a_owner[at] != a_owner[at - 1] and b_owner[at] != b_owner[at - 1]):
                own = [",".join(str(ids[i]) for i in sorted(set(owner[start:at]))) for ids, owner in ((a, a_owner), (b, b_owner))]
                groups.append("|".join(own))
                start = at
        rows.append((len(a), len(b), groups, links))
        held.update(set(links))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(held[k] == most[k[0]] for k in links), sum(held[k] for k in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in rows
    ]


@pytest.mark.parametrize("pairs", [None, 7])
def test_alignments_equal_brute_force(spark, monkeypatch, pairs):
    if pairs:  # the counts are looked up in several passes
        monkeypatch.setattr(alignment, "PASS_PAIRS", pairs)
    texts = [None, "", " ", "a", "<s> <|endoftext|>", "it's  ½ x² 日本語 🙂🙂\n\tdone", "unbelievably unbelievable", "▁odd", "a \0b", "a" * 4001, "x y " * 300]
    texts += texts[6:8]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "doc_id long, text string, aligned string, row int")
    found = alignment.align_documents(docs, alignment.read_tokenizers()).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in found] == align_by_hand(texts)
    assert alignment.align_documents(docs.limit(0), alignment.read_tokenizers()).collect() == []


def runs_by_hand(scores):
    """Maximal runs by their definition: the best run, then the same to its left and right."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return runs_by_hand(scores[:i]) + [(i, j, best[0])] + [(a + j, b + j, s) for a, b, s in runs_by_hand(scores[j:])]


def test_runs_are_all_maximal_ones():
    rng = random.Random(5)
    for _ in range(300):
        # powers of two, so no two different runs have one sum
        scores = [float(rng.choice([-1, 1]) * rng.choice([1, 2, 4, 8]) + i / 1024 / 64) if rng.random() < 0.5 else -0.5 for i in range(rng.randrange(14))]
        hits = [(i, i, i + 1, s) for i, s in enumerate(scores) if s != -0.5]
        found = [(r.start, r.end, round(r.score, 9)) for r in toxicity.best_runs(hits, -0.5)]
        assert found == [(a, b, round(s, 9)) for a, b, s in runs_by_hand(scores)], scores


def test_toxic_passages_are_found_where_they_stand(spark):
    rng = random.Random(8)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    rows = []
    for i in range(400):  # made up for the test: two odd words stand for insults
        words = rng.choices(plain, k=60)
        if i % 5 == 0:
            words[20:20] = rng.choices(["Grumblig", "snarkish"], k=3)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.filter("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.with_toxicity(docs.filter("doc_id >= 300"), model, "found").collect()
    for r in found:
        assert (r["found"]["score"] > 0.5) == bool(r["toxic"]) and len(r["found"]["passages"]) == r["toxic"]
        for p in r["found"]["passages"]:
            assert set(r["text"][p["start"] : p["end"]].split()) <= {"Grumblig", "snarkish"} and p["chance"] < toxicity.CHANCE
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (2, "x " * 100_000 + "snarkish snarkish", "b")], "doc_id long, text string, toxic string")
    scores = [r["found"] for r in toxicity.with_toxicity(odd, model, "found").orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and not scores[0]["passages"] and scores[2]["passages"][0]["start"] == 200_000
    unlabelled = toxicity.train_toxicity(docs, docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.with_toxicity(docs.limit(1), unlabelled, "found").first()["found"]["score"] == 0.5


def test_held_out_toxicity(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(root + "/labels.parquet").filter("toxic IS NOT NULL")
    found = toxicity.document_toxicity(spark, root).filter("held_out").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95
