"""The corpus operators against brute force, libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curvefold.llm import (grammar, near_duplicates, neighbours, packing, page_text, piece_codec, quality,
                           repeated_passages, sharding, suffix_array, token_store, toxicity)
from curvefold.llm.word_codec import WordCodec
from curvefold.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(texts: list[str | None], end: int) -> list[np.ndarray]:
    coded = Tokenizer.from_file(WORDS).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*c.ids, end], "<u4") for c in coded]


def test_packing_places_every_piece_once(documents, no_documents):
    rows = packing.pack_documents(documents, WORDS).toPandas()
    source = documents.toPandas()
    want = dict(zip(source.doc_id, ids_of(source.text.tolist(), packing.END_ID)))
    for doc, pieces in rows.groupby("doc_id"):
        ids = want.pop(doc)
        for p in pieces.sort_values("piece").itertuples():
            part = ids[p.start:p.start + p.length]
            assert p.start == p.piece * 4096 and p.ids_crc32 == zlib.crc32(part) and len(part) == p.length
        assert pieces.length.sum() == len(ids)
    assert not want
    for _, row in rows.sort_values("offset").groupby("sequence_id"):
        assert (row.offset.to_numpy() == np.cumsum(row.length) - row.length).all() and row.length.sum() <= 4096
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 4096) + 1
    assert packing.pack_documents(no_documents, WORDS).count() == 0


def test_ids_of_words_equal_the_library():
    # Made-up texts; the first letters turn into a letter and a mark when lower-cased or composed.
    pool = [*"İक़שׂabcßéñŉǰ日¼.,;:!?*'\"$%&()#<>|-0123 \t\n\u0301\u0307\u00a0", "क़", "<|endoftext|>", "'ll"]
    rng = np.random.default_rng(6)
    texts = ["İYİ.", None, "", *("".join(rng.choice(pool, n)) for n in rng.integers(0, 30, 4000))]
    ids, bounds = WordCodec(WORDS).encode(pa.array(texts))
    for k, want in enumerate(ids_of(texts, 0)):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == want[:-1].tolist(), ascii(texts[k])


def test_token_store_round_trip(spark, documents, no_documents):
    path = scratch_path(spark, "store")
    token_store.write_tokens(documents, WORDS, path)
    got = token_store.read_counts(spark, path).orderBy("start").collect()
    source = documents.orderBy("doc_id").toPandas()
    start = 0
    for row, doc, ids in zip(got, source.doc_id, ids_of(source.text.tolist(), 2), strict=True):
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    block = spark.read.parquet(path).first().asDict()
    for k, (_, ids) in enumerate(token_store.block_documents(block)):
        assert (token_store.one_document(block, k) == ids).all()
    empty = scratch_path(spark, "store")
    token_store.write_tokens(no_documents, WORDS, empty)
    assert token_store.read_counts(spark, empty).count() == 0


@pytest.mark.parametrize("chunk", [50_000, 700])
def test_pieces_equal_the_library_wherever_texts_are_cut(documents, no_documents, chunk):
    encoded = piece_codec.encode_documents(documents, PIECES, chunk)
    rows = piece_codec.decode_documents(encoded, PIECES).toPandas().sort_values(["doc_id", "chunk"])
    model = SentencePieceProcessor(model_file=PIECES)
    found = rows.groupby("doc_id").agg({"ids": lambda x: b"".join(map(bytes, x)), "text": "".join})
    for doc, text in documents.select("doc_id", "text").collect():
        assert np.frombuffer(found.ids[doc], "<i4").tolist() == model.encode(text or "")
        assert found.text[doc] == (text or "").replace("▁", " ")
    assert piece_codec.encode_documents(no_documents, PIECES).count() == 0


def test_quality_measures_and_ablation(documents, no_documents):
    rows = quality.apply_policy(quality.ledger(documents), 1)
    for row in rows.collect():
        words = words_of(row.text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (row.text or "").split("\n") if words_of(x)]
        m = row.ledger
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))
        letters = sum(c.isalpha() for c in row.text or "")
        fails = [len(words) < 20, 100 * len(repeated) > 30 * len(words),
                 10 * len(re.findall(r"[#*$%&|<>]", row.text or "")) > 3 * len(words),
                 2 * (len(lines) - len(set(lines))) > len(lines), 10 * (row.text or "").count("!") > 3 * len(words),
                 5 * sum(a == b for a, b in zip(words, words[1:])) > len(words), 2 * letters < m.word_chars,
                 not 2 * len(words) <= m.word_chars <= 50 * len(words)]
        assert m.failures == sum(1 << k for k, failed in enumerate(fails) if failed), row.doc_id
    removed = {r.rule: r.removed_alone for r in quality.ablation(rows, 1).collect()}
    assert removed["few_words"] == rows.where("ledger.n_words < 20 and ledger.failures & 3 = 1").count()
    assert quality.ledger(no_documents).count() == 0


def test_near_duplicates_equal_all_pairs(documents, no_documents):
    rows = documents.select("doc_id", "text").collect()
    sets = {}
    for doc, text in rows:
        w = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def repeats_by_scan(rows: list[tuple]) -> dict[int, tuple]:
    first: dict[bytes, tuple] = {}
    want = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if first.setdefault(data[i:i + 100], (doc, i)) != (doc, i):
                gone[i:i + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return want


def test_repeated_passages_equal_a_scan(documents, no_documents):
    want = repeats_by_scan(documents.select("doc_id", "text").collect())
    got = {r[0]: tuple(r)[1:] for r in repeated_passages.repeat_summary(documents).collect()}
    assert got == want and sum(x[1] for x in want.values())
    cleaned = repeated_passages.without_repeats(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == documents.count()
    assert repeated_passages.repeat_summary(no_documents).count() == 0


def test_a_passage_in_many_texts_is_spread_over_tasks(spark):
    rng = np.random.default_rng(4)
    own = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    quote = own(260)
    rows = [(i, own(150) + quote + own(150)) for i in range(2500)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    checked = repeated_passages._checked(documents)
    matched = repeated_passages._matched(checked)
    most = lambda rows: rows.where("key is not null").groupBy("key").count().agg(F.max("count")).first()[0]
    assert most(matched) > repeated_passages.COMMON >= most(repeated_passages._compared(checked, matched))
    got = {r[0]: tuple(r)[1:] for r in repeated_passages.repeat_summary(documents).collect()}
    assert got == repeats_by_scan(rows)


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    for n in range(1, 80):
        data = rng.integers(0, 1 + n % 4 + 1, n).astype(np.uint8)
        text = data.tobytes()
        order = suffix_array.suffix_array(data, suffix_array.words_at(data), n)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])


def test_shards_share_the_mixture(documents, no_documents):
    rows = sharding.interleaved_shards(documents, 4).toPandas()
    assert sorted(rows.doc_id) == sorted(r.doc_id for r in documents.select("doc_id").collect())
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    hot = rows[rows.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert sharding.interleaved_shards(no_documents, 4).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 16)).round(2).astype(np.float32)
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16),
           (904, [1.0] * 17), *((i, [float("nan")] * 40) for i in range(1000, 1400))]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).toPandas()
    assert sorted(got.query_id.unique()) == list(range(0, 300, 20))
    hits = 0
    for q, found in got.sort_values("rank").groupby("query_id"):
        score = vectors.astype(float) @ vectors[q].astype(float)
        best = [i for i in np.lexsort((np.arange(300), -score.round(9))) if i != q][:5]
        hits += len(set(best) & set(found.vec_id))
        assert np.allclose(found.score, score[found.vec_id])
    assert hits >= 0.9 * len(got)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True), 5).count() == 0


def test_toxicity_finds_held_out_words(spark, no_documents):
    # Invented texts: "bad" words stand for toxic ones.
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):
        words = [f"word{k}" for k in rng.integers(0, 400, 40)]
        if i % 5 == 0:
            words[3:6] = [f"bad{k}" for k in rng.integers(0, 6, 3)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None), (1001, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit(documents, known, "doc_id % 3 <> 0")
    got = {r.doc_id: r.score for r in toxicity.score_documents(documents, model).collect()}
    right = [(got[i] >= 0.5) == (i % 5 == 0) for i in range(0, 600, 3)]
    assert np.mean(right) > 0.95 and got[1000] == got[1001] < 0.5
    assert toxicity.drop_toxic(documents, model).columns == documents.columns
    blank = toxicity.fit(no_documents, known.limit(0), "true")
    assert toxicity.score_documents(documents, blank).count() == len(rows)


def test_page_text_keeps_the_article(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><ul><li>Home</li></ul></nav><div class="ad">Buy this, now, really.</div><article><h1>A &amp; B</h1>
      <p>First line,<br>with   text; and more, of it.<p>Second <b>one, it goes on.</p><ul><li>x</li></ul></article>
      <div id="comments"><p>Nice, very nice, thanks.</p></div><footer>(c)</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "plain text")]
    got = {r.page_id: r.text for r in page_text.extract(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "A & B\n\nFirst line, with text; and more, of it.\n\nSecond one, it goes on.\n\nx",
                   2: "", 3: "", 4: "plain text"}


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', "form id=page",
                                     'div class="comments-open"', 'x-page class="overflow-hidden"'])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_a_wrapper_named_like_surroundings_keeps_its_article(wrapper, holder):
    # An invented page, with replies longer than the article.
    page = f"""<body><div class="menu"><a>Home</a></div><{wrapper}><{holder}><p>First line, of it.</p>
      <p>Second one, it goes on.</p></{holder}><div class="sidebar"><p>Buy, now.</p></div>
      <div id="comments"><article class="comment"><p>{"Nice, very nice, thanks. " * 9}</p></article></div>
      </{wrapper.split()[0]}><div class="ad">Buy this.</div><footer>(c)</footer>"""
    got = page_text.main_text(page)
    assert got == "First line, of it.\n\nSecond one, it goes on."


def test_sections_and_titles_in_elements_of_their_own_are_kept():
    # Invented pages without an article element.
    long = "It goes on, and on, with many words. " * 8
    page = f"""<body><div class="menu"><a>Home</a></div><div><a>News</a></div><div class=head1><h1>Title</h1></div>
      <div class=text><p class=it's>{long}</p><p>Second, of it.</p></div><div class=more><h2>More</h2><p>A short one.</p></div>
      <div><a>Next</a></div><footer>(c)</footer>"""
    assert page_text.main_text(page).split("\n\n") == ["Title", long.strip(), "Second, of it.", "More", "A short one."]


@pytest.mark.parametrize("part", ["<a ", '<a x="', "<div>x", "<b>", "</i>", "<!-", "<p class='", "<title>", "<b></i>"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    page_text.main_text("<p>Text, first.</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8


def test_rules_are_found_until_no_pair_is_frequent():
    rng = np.random.default_rng(5)
    for vocabulary in (49_000, 70_000):
        ids = np.tile(np.append(rng.integers(3, vocabulary, 500), 2), 40)
        symbols, rules = grammar.compress(ids, vocabulary, 2)
        assert (grammar.expand(symbols, rules) == ids).all()
        assert len(symbols) == 80 and rules.expansion.max() == 500


def test_every_distinct_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    codec = WordCodec(WORDS)
    codec.known = Counted()
    for texts, distinct in ((["one two one", "two three"], 3), (["three four", "one"], 3)):
        before = codec.known.lookups
        ids, bounds = codec.encode(pa.array(texts))
        assert codec.known.lookups - before == distinct
        for k, text in enumerate(texts):
            own = codec.tokenizer.encode(text, add_special_tokens=False).ids
            assert ids[bounds[k]:bounds[k + 1]].tolist() == own
