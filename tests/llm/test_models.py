"""Language identification, page text, language-model scores and token files."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netpulse.llm import backoff_lm, html_text, language_id, packed_ids, token_files


def _speech(seed: int, letters: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_languages_on_held_out_texts(spark, odd_docs, no_docs):
    letters = {"xa": "aaabcdeeft", "xb": "eeghijklaa", "xc": "éèaouprst"}  # made-up languages that share letters
    learnt = [(_speech(i, chars, 60), name) for name, chars in letters.items() for i in range(30)] + [("x", None), (None, "xa")]
    model = language_id.learn_languages(spark.createDataFrame(learnt, "text string, lang string"))
    rows = [(_speech(100 + i, chars, 12), name) for name, chars in letters.items() for i in range(30)]
    got = language_id.identify_language(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 88 and all(0 <= r.score <= 1 for r in got)
    odd = language_id.identify_language(odd_docs, model)
    assert set(odd.columns) == {*odd_docs.columns, "lang_pred"} and odd.count() == odd_docs.count()
    assert odd.where("text is null or text = ''").select("lang_pred", "score").distinct().collect() == [("und", 0.0)]
    assert language_id.identify_language(no_docs, model).count() == 0
    assert language_id.learn_languages(no_docs) is None
    assert {r.lang_pred for r in language_id.identify_language(odd_docs, None).collect()} == {"und"}


def test_languages_with_many_copies_or_only_long_texts_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_BYTES", 5000)
    # Made-up texts: 40 distinct ones beside 20,000 copies of another, and a language with a single long text.
    few = spark.createDataFrame([(_speech(i, "abcdef", 30), "xa") for i in range(40)] + [(_speech(99, "éuvwxyz", 2000), "xb")], "text string, lang string")
    copies = spark.range(20_000).select(F.lit(_speech(50, "abcdef", 80)).alias("text"), F.lit("xa").alias("lang"))
    sample = language_id.training_sample(few.union(copies), "text", "lang")
    assert len(sample["xa"]) > 10 and [0 < len(t) <= 1000 for t in sample["xb"]] == [True]


def test_code_lengths_ignore_how_texts_are_cut(monkeypatch):
    model = language_id.train({"a": [b"abc abd abe"], "b": [b"xyz abz"]})
    texts = ["abc xyz", "", "a", None, "zzz é abd" * 9]
    whole = language_id.code_lengths(model, pa.array(texts))
    monkeypatch.setattr(language_id, "CHUNK", 4)
    assert np.allclose(language_id.code_lengths(model, pa.array(texts)), whole)
    alone = [language_id.code_lengths(model, pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(alone, whole) and (whole[[1, 3]] == 0).all()
    # "ab" after "a": each context gives count / (symbols + kinds); the first letter follows three blanks.
    assert math.isclose(language_id.code_lengths(language_id.train({"a": [b"ab"]}), pa.array(["a"]))[0][0], 1.0, rel_tol=1e-6)


def test_page_text(spark):
    pages = [f"<html><head><title>t</title><script>if (a<b) x='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a>"
             f"<li><a href='/b'>About us</a></ul></nav><article><h1>Title &amp; {i}</h1><p><b>First  part,\n of text.<br><p>Second "
             f"<i>in</i>line &lt;{i}&gt;</article><section class='comments'><p>Nice post</p></section><footer>&copy; me</footer>"
             for i in range(40)]
    want = [f"Title & {i} First part, of text. Second inline <{i}>" for i in range(40)]
    rows = [(i, p, "old") for i, p in enumerate(pages)] + [(90, None, "old"), (91, "", None), (92, "<p", None), (93, "<!-- x", None)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()}
    assert [got[i] for i in range(40)] == want and [got[i] for i in (90, 91, 92, 93)] == [""] * 4
    assert html_text.extract_text(spark.createDataFrame([], "page_id int, html string")).count() == 0


def test_labeller_on_new_layouts():
    texts = [_speech(i, "abcdefgh", 40) + "." for i in range(50)]
    model = html_text.train_labeller([f"<article><p>{t}</p></article>" for t in texts[:25]], made_up=600)
    rng, right, total = random.Random(77), 0, 0
    for _ in range(150):
        html, labels = html_text.made_up_page(rng, texts[25:])
        blocks = html_text.read_blocks(html)
        assert len(blocks) == len(labels)
        right += ((model.scores(html_text.block_inputs(blocks), np.array([0, len(blocks)])) > 0.5) == labels).sum()
        total += len(labels)
    assert right / total > 0.97


def test_backoff_scores(odd_docs, odd_rows, no_docs):
    texts: dict = {}
    for i, t, _ in odd_rows:
        texts.setdefault(i, []).append(re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower()))
    own, three = {}, Counter()
    for i, some in texts.items():
        own[i] = Counter()
        for t in some:
            x = ["<", "<", *t, ">"]
            own[i].update(zip(x, x[1:], x[2:]))
        three.update(own[i])
    pair, before, middle, last = Counter(), Counter(), Counter(), Counter()
    for (u, v, w), n in three.items():
        pair[v, w] += n; before[u, v] += n; middle[v] += n; last[w] += n
    got = backoff_lm.score_documents(odd_docs).collect()
    assert {r.doc_id for r in got} == set(own)
    for r in got:
        if len(texts[r.doc_id]) > 1:
            continue  # rows with one id are tallied slice by slice
        mine, single, score = Counter(), Counter(), 0.0
        for (u, v, w), n in own[r.doc_id].items():
            mine[v, w] += n
            single[w] += n
        for (u, v, w), n in own[r.doc_id].items():
            chance = (three[u, v, w] / before[u, v] if three[u, v, w] > n else 0.4 * pair[v, w] / middle[v]
                      if pair[v, w] > mine[v, w] else 0.16 * (last[w] if last[w] > single[w] else 1) / sum(three.values()))
            score += n * math.log10(chance)
        assert math.isclose(r.score, score / r.n_words, rel_tol=1e-9) and r.n_words == sum(own[r.doc_id].values())
    assert backoff_lm.score_documents(no_docs).count() == 0


def test_texts_of_unseen_words_score_lowest(spark):
    # Made-up texts: many rare words that a few documents share, and one text of words that no other has.
    rng = random.Random(8)
    rare = [f"w{i}" for i in range(12_000)]
    rows = [(i, " ".join(rng.choices(rare, k=400))) for i in range(150)] + [(999, "qzx " * 50 + " ".join(f"zz{i}" for i in range(350)))]
    got = {r.doc_id: r.score for r in backoff_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[999] < min(score for i, score in got.items() if i != 999) - 0.3


def test_packed_ids_round_trip():
    rng = np.random.default_rng(4)
    for n in (0, 1, 255, 256, 257, 5000):
        for ids in (rng.integers(0, 50_000, n), np.where(rng.random(n) < 0.03, 2**32 - 1, rng.integers(7, 9, n)), np.full(n, 5)):
            ids = ids.astype(np.uint32)
            sections = packed_ids.pack_ids(ids)
            assert (packed_ids.unpack_ids(sections, n) == ids).all()
            assert (packed_ids.unpack_ids(sections, n // 3, n // 2) == ids[n // 2: n // 2 + n // 3]).all()


def test_token_files(odd_docs, odd_rows, no_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(odd_docs, str(tmp_path / "ids"), path, end_id=1)
    got = token_files.read_token_files(files).withColumn("crc", F.crc32("ids")).collect()
    want = Counter((i, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], np.uint32).tobytes()))
                   for i, t, _ in odd_rows)
    assert Counter((r.doc_id, r.crc) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids) // 4
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids)
    assert token_files.write_token_files(no_docs, str(tmp_path / "none"), path, end_id=1).count() == 0


def test_word_encoder_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    texts = ["It's THE end... of'm 'tis don't!", "Straße İstanbul ŉ ﬁne étude café", "a1b2 x_y 3,000.50 <|endoftext|> ok", "世界 und mehr 😀",
             "word, word. (word) word's ...word", ""]
    for text in texts:
        own = np.frombuffer(encoder.encode([text.encode()])[0], np.uint32).tolist()
        assert own == tokenizer.encode(text, add_special_tokens=False).ids
