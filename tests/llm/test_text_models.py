"""Text operators against exact counterparts, round trips and held-out accuracy, odd rows included."""

import hashlib
import json
import os
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldgate.llm import bpe, language, mixing, pages, personal, quality, urls
from fieldgate.llm.tagger import Tagger

ODD_TEXTS = ["", " ", "a" * 5000, "  two\n\n  gaps \t", "it's ½ x² 日本語 🙂🙂", "<|endoftext|>a<|endoftext|>", "====" * 90, " " * 300 + "x", "aaabaaab" * 40, "a \0b", "\0 \0\0 x", "ab" * 9000]


def test_encoding_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        codec = bpe.BpeCodec(bpe.BpeVocabulary(json.load(file)))
    known = Tokenizer.from_file(path)
    for text, ids in zip(ODD_TEXTS, codec.encode_texts(ODD_TEXTS), strict=True):
        expected = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == known.decode(expected, skip_special_tokens=False)


def test_every_character_is_encoded_like_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = bpe.BpeCodec(bpe.BpeVocabulary(json.load(file)))
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [f"a {chr(c)}b{chr(c)} {chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    expected = [e.ids for e in known.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode_all(texts)] == expected


def test_one_long_word_does_not_take_its_length_for_every_other_word():
    codec = bpe.BpeCodec(bpe.BpeVocabulary(json.loads(bpe.read_vocabulary())))
    text = " ".join([*(f"{i:05d}" for i in range(19_000)), "xy" * 125])
    tracemalloc.start()
    try:
        ids = codec.encode_texts([text])[0]
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
    assert codec.decode(ids) == text


def test_missing_empty_and_repeated_texts(spark):
    rows = [(1, None), (2, ""), (3, "hello there"), (3, "hello there")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "id long, text string, ids string")
    found = bpe.with_tokens(docs, bpe.read_vocabulary(), "found").select("id", "ids", "found.*").toDF("id", "own", "ids", "back")
    stored = bpe.with_decoded_text(found, bpe.read_vocabulary(), "again", "ids").orderBy("id").collect()
    assert [(r["own"], len(r["ids"]) > 0, r["back"], r["again"]) for r in stored] == [("kept", bool(t), t or "", t or "") for _, t in rows]
    assert bpe.with_tokens(docs.limit(0), bpe.read_vocabulary(), "found").count() == 0


def test_registered_digests_match_the_library(spark, sf_dir):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r["doc_id"]: tuple(r)[1:] for r in bpe.token_digests(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    for doc, encoded in zip(docs, known.encode_batch([d["text"] or "" for d in docs], add_special_tokens=False), strict=True):
        ids, back = np.array(encoded.ids, "<u4").tobytes(), known.decode(encoded.ids, skip_special_tokens=False)
        assert got[doc["doc_id"]] == (len(encoded.ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest())


def test_last_stage_decodes_what_it_encodes(spark):
    docs = spark.createDataFrame([(i, "web", text) for i, text in enumerate(["hello there", "it's ½ x² 日本語 🙂"])], "doc_id long, source string, text string")
    rows = corpus_pipeline.encode_texts(spark, docs, "").join(docs, "doc_id").collect()
    assert len(rows) == 2 and all(r["n_tokens"] > 0 and r["decoded_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in rows)


def test_grades_separate_held_out_texts(spark):
    # made up for the test: harsh texts hold one odd word, poor ones shout
    rng = np.random.default_rng(1)
    words = ["the", "cat", "sat", "on", "green", "hills", "with", "many", "quiet", "friends"]
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(words, 30))
        grade = i % 3
        rows.append((i, text + " grumbly" if grade == 0 else text.upper() + "!!" if grade == 1 else text, grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train_grades(docs.filter("doc_id < 450"), docs.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    kept = {r["grade"] for r in quality.select_graded(docs.filter("doc_id >= 450"), model).collect()}
    assert kept == {2}
    odd = spark.createDataFrame([(1, None, 5), (2, " ", 5), (3, rows[2][1], 5)], "doc_id long, text string, _grade int")
    assert [r["doc_id"] for r in quality.select_graded(odd, model).collect()] == [3]


def test_grades_and_languages_without_much_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    for ratings, want in (([], {1}), ([(1, 0)], set()), ([(1, 2)], {1})):
        model = quality.train_grades(docs, spark.createDataFrame(ratings, "doc_id long, grade int"))
        assert {r["doc_id"] for r in quality.select_graded(docs, model).collect()} == want
        assert quality.select_graded(docs.limit(0), model).count() == 0
    found = language.with_language(docs, language.train_languages(docs), "found").collect()
    assert [tuple(r["found"]) for r in found] == [("und", 0.0)] * 2


def test_held_out_languages(spark, sf_dir):
    found = language.document_languages(spark, sf_dir).filter("held_out")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert not language.trigram_profiles(["", None, "12 !?"]).any()


def test_the_last_letter_counts():
    assert language.trigram_profiles(["A.", "a", "1", "b"]).any(axis=1).tolist() == [True, True, False, True]
    alone, followed, marked = language.trigram_profiles(["so it was"]), language.trigram_profiles(["so it was", "then"]), language.trigram_profiles(["so it was ?!"])
    assert np.array_equal(alone[0], followed[0]) and np.array_equal(alone[0], marked[0])


def test_long_texts_profile_like_short_ones():
    whole = "ein kurzer satz über nichts " * 60_000
    assert np.allclose(language.trigram_profiles([whole])[0], language.trigram_profiles([whole[: 28 * 100]])[0], atol=0.02)


def test_mix_meets_targets_and_repeats_whole_passes(spark):
    # one source holds most words, another is too small for its target
    rows = [(i, "w " * 10, "a" if i < 20 else "b" if i < 400 else None) for i in range(600)] + [(900, None, "b"), (901, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs)
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert words["a"] == 3 * 200  # stops at three passes
    rest = 6000 - 600
    assert abs(words["b"] - rest * 2 / 3) <= 10 and abs(words[None] - rest / 3) <= 10
    assert mixed.columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,count", [(None, 0), ("", 0), (" \t\n", 0), ("a", 1), (" a  b\n c ", 3), ("a b", 1)])
def test_word_count(spark, text, count):
    assert spark.createDataFrame([(text,)], "t string").select(mixing.word_count(F.col("t"))).first()[0] == count


# numbers and names below are made up for the test
def test_pattern_spans():
    found = personal.pattern_spans("x@y a.b@c.de, 1.2.3.4 1.2.3.999, 4111 1111 1111 1111 +1 (212) 555-0100")
    assert [(personal.KINDS[k], a, b) for a, k, b in found] == [("email", 4, 12), ("ip", 14, 21), ("card", 33, 52), ("phone", 53, 70)]
    assert personal.pattern_spans("1" * 20_000 + "@" * 20_000) == []


def test_tagged_phone_numbers_count_beside_other_numbers(monkeypatch):
    cases = {
        "call +1 (212) 555-0100 10.20.30.40 now": ("+1 (212) 555-0100 10.20", "call [PHONE] [IP] now"),
        "call +1 (212) 555-0100 20240106 now": ("+1 (212) 555-0100 20240106", "call [PHONE] 20240106 now"),
        "call 0301 / 445566 now": ("0301 / 445566", "call [PHONE] now"),
        "room +12 34 now": ("+12 34", "room +12 34 now"),
    }
    tagged = [[(text.index(told), 3, text.index(told) + len(told))] for text, (told, _) in cases.items()]
    monkeypatch.setattr(personal, "tag_texts", lambda texts, tagger: tagged)
    found = personal.personal_spans(list(cases), None)
    assert [personal.redacted(text, spans) for text, (_, spans) in zip(cases, found, strict=True)] == [after for _, after in cases.values()]


def test_redaction_keeps_everything_else(spark):
    docs = spark.createDataFrame([(1, "mail a.b@c.de now"), (2, None), (3, "")], "doc_id long, text string")
    rows = personal.redact_personal(docs, Tagger.untrained(5)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["mail [EMAIL] now", None, ""]


def test_tagger_learns_and_windows_join():
    tagger = Tagger.untrained(len(personal.KINDS) + 1)
    x, y = personal.training_windows([], windows=1500)
    tagger.train(x[:1300], y[:1300], steps=120)
    scores = tagger.emissions(x[1300:].ravel(), np.arange(200) * x.shape[1], np.full(200, x.shape[1]))
    guess = np.array([tagger.best_tags(scores[:, i * x.shape[1] : (i + 1) * x.shape[1]].T) for i in range(200)])
    assert (guess == y[1300:]).mean() > 0.93
    assert personal.tag_texts(["", "a" * 5000, ""], tagger)[0] == []


def test_urls(spark):
    addresses = ["https://a.NET/x", "https://a.example.net/en/1", "http://x.org/free-bets", "http://x.org/better-freedom", "http://casino.org/", "no address", None, "http://net?q"]
    rules = [urls.HostRule("block", "net", "/"), urls.HostRule("allow", "example.net", "/en/")]
    table = spark.createDataFrame([(i, u, "mine", i) for i, u in enumerate(addresses)], "id int, url string, host string, verdict int")
    found = urls.judge_urls(table, rules, "judged")
    rows = found.orderBy("id").collect()
    judged = [r["judged"] for r in rows]
    assert [r["verdict"] for r in judged] == ["block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert [r["rule"] for r in judged] == ["net/", "example.net/en/", None, None, None, None, None, None]
    assert (judged[0]["host"], judged[0]["path"], judged[7]["host"], judged[5]["host"]) == ("a.net", "/x", "net", "")
    assert [(r["host"], r["verdict"]) for r in rows] == [("mine", i) for i in range(len(addresses))]  # the caller's own columns
    assert urls.judge_urls(table.limit(0), rules, "judged").collect() == []


def test_main_text():
    page = "<title>T</title><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three</b><p>To.</p><aside>ad</aside></article><footer>end</footer>"
    assert pages.main_text(page) == "A & B\nOne two three\nTo."
    running = "It was the best of all that we had seen on the way to the hills. " * 4
    plain = f"<div><a href=x>About us and all of our many other pages</a></div><p>{running}</p><p>Short.</p><p>{running}</p><div class='cookie-notice'>{running}</div>"
    assert pages.main_text(plain).split("\n")[1] == "Short." and pages.main_text(plain).count("\n") == 2
    assert [pages.main_text(x) for x in (None, "", "<p>", "<script>x")] == ["", "", "", ""]


def test_broken_markup_is_read_in_one_pass():
    start = time.perf_counter()
    for junk in ("<a ", "<!x ", "<a '\"", "</script ", '<a ">" '):
        for end in ("", ">", "'>", '">'):
            pages.main_text(junk * (300_000 // len(junk)) + end)
    assert time.perf_counter() - start < 20
    assert pages.main_text("<p>We met at noon, a <b and c") == "We met at noon, a <b and c"
    assert pages.main_text('<p>We met <b title="x>at noon.</b></p>') == "We met at noon."
    assert pages.main_text("<p>We met <b title='1 > 0'>at noon.</b><!-- > never closed") == "We met at noon."
    assert pages.main_text("<p>We met at noon.<!-- never closed") == "We met at noon."


def test_text_after_unclosed_furniture():
    running = "It was the best of all that we had seen on the way to the hills. " * 4
    for page in (
        f"<div><p class=notice>We use cookies.<p>{running}</div>",
        f"<ul><li class=share>Send<li>{running}</ul>",
        f"<div><ul><li class=share>Send<ul><li>Mail</ul></ul><p>{running}</div>",
        f"<div><p class=notice>We use cookies.</div>{running}",
        f"<div><span class=share><b>Send</span></b>{running}</div>",
    ):
        assert pages.main_text(page) == running.strip()
    assert pages.main_text("<p>We met at noon.</p><p>Then it rained.</p>") == "We met at noon.\nThen it rained."
    assert pages.main_text("<p><b>" * 50_000 + running) == running.strip()


def test_block_rules_judge_pages_with_an_article():
    running = "It was the best of all that we had seen on the way to the hills. " * 4
    links = "<ul><li><a href=x>More about hills</a><li><a href=y>More about ways</a></ul>"
    teaser = "<article class=related><h2>Read next</h2><a href=x>A day at the sea</a></article>"
    assert pages.main_text(f"<div><p>{running}</p></div>{teaser}<footer>end</footer>") == running.strip()
    assert running.strip() in pages.main_text(f"<div><p>{running}</p></div><article>Hills</article>")
    assert pages.main_text(f"<article><h1>Hills</h1><p>{running}</p>{links}</article>") == f"Hills\n{running.strip()}"
    # languages without known stop words, and listings, stay whole in an article
    other = "Dzisiaj rano poszliśmy razem przez las, potem wróciliśmy drogą wzdłuż rzeki. " * 3
    assert pages.main_text(f"<nav>Menu</nav><article><h1>Las</h1><p>{other}</p>{links}</article>") == f"Las\n{other.strip()}"
    assert pages.main_text(f"<article><p>{running}</p><pre>{'x = y; ' * 30}</pre></article>").count("\n") == 1
    assert pages.main_text("<nav>Menu</nav><p>We met at noon.</p><footer>end</footer>") == "We met at noon."
