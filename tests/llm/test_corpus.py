"""Corpus operators against plain Python versions of what they promise."""

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each
from leadline.llm import archives, language
from leadline.llm.html_text import Page, main_text
from leadline.llm.licenses import _strongest, license_statements
from leadline.llm.mixing import mix_sources, repeat_documents, word_count
from leadline.llm.near_vectors import near_vectors
from leadline.llm.ngram_join import link_sets, near_duplicates
from leadline.llm.pieces import ChunkTable, decoder, encoder, read_model
from leadline.llm.quality import MEASURES, quality, shouting
from leadline.llm.toxicity import fit, toxicity
from leadline.llm.words import Words, prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id: long, text: string, lang: string, source: string, quality: string"
# Made-up words, so that no text here can be taken for a real one.
VOCABULARY = [a + b for a in ("ba", "de", "fi", "go", "lu", "mé") for b in ("ron", "tal", "mis", "ver", "quo")]


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + draw.choice(("", "", "x", "y", ".")) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with nulls, empty and odd white space, repeats, copies and one very long text."""
    base = prose(1, 120)
    return [None, "", " \t\n ", "one", "two\vwords", base, base, base.upper().lower(), base.replace("ron", "rom", 2),
            base + " tail", prose(2, 40), "same line here\n" * 30, "a b c " * 40, prose(3, 30_000),
            "### | $$$ " * 40 + prose(4, 60), prose(5, 90).upper(), "é" * 3000, *(prose(k, 60 + k) for k in range(6, 30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, None if k % 7 == 3 else f"s{k % 3}", "own column") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_words_equal_the_pattern(texts):
    w = Words(pa.array(texts, pa.string()))
    assert np.diff(w.bounds).tolist() == [len(WORD.findall(t or "")) for t in texts]
    names = [m for t in texts for m in WORD.findall(t or "")]
    assert len(set(zip(names, w.hashes.tolist(), strict=True))) == len(set(names)) == len(set(w.hashes.tolist()))


def test_quality_measures_and_verdict(spark, docs, texts):
    found = by_id(quality(docs))
    for k, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(runs)
        covered = {i + d for i, r in enumerate(runs) if seen[r] > 1 for d in range(3)}
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                  len(lines) - len(set(lines)), len(covered))
        got = found[k]["quality"]
        assert tuple(got[m] for m in MEASURES) == wanted, k
        assert got.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert found[5]["quality"].kept and found[13]["quality"].kept
    assert not any(found[k]["quality"].kept for k in (0, 1, 11, 12, 14, 15))
    assert quality(empty(spark)).count() == 0


def test_abbreviations_in_other_scripts_do_not_shout():
    asked = ["Новый порт USB и совет NATO в этом городе", "Η νέα θύρα USB", "BUY NOW, it is CHEAP", "ÉTÉ À LA PLAGE", "A quiet text"]
    assert shouting(Words(pa.array(asked))).tolist() == [False, False, True, True, False]


def shingles(text, width=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates(docs, "doc_id"))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {
        k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert near_duplicates(empty(spark), "doc_id").count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (None, prose(2, 60)), (None, prose(3, 60))]
    kept = one_of_each(spark, spark.createDataFrame(rows, "doc_id: long, text: string"), "")
    assert sorted(r.text for r in kept.collect()) == sorted(t for k, t in rows if k != 2)


def test_near_copies_meet_among_longer_texts_with_their_passage(spark):
    # Made-up numbered words; each longer text holds the passage and words of its own.
    passage = " ".join(f"p{k}" for k in range(28))
    rows = [(k, f"{passage} " + " ".join(f"w{k}x{j}" for j in range(30))) for k in range(3000)]
    rows += [(k, f"{passage} " + " ".join(f"e{k}x{j}" for j in range(2))) for k in (9000, 9001)]
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id: long, text: string").repartition(8), "doc_id"))
    assert found[9000].component_id == found[9001].component_id == 9000
    assert all(found[k].component_id == k for k in range(3000))


def test_tree_join_finds_every_group():
    draw = np.random.default_rng(3)
    sets = []
    for size in draw.integers(1, 300, 150):
        base = draw.integers(1, 1 << 62, size).astype(np.uint64)
        sets += [np.unique(base), np.unique(np.append(base[size // 12:], draw.integers(1, 1 << 62, size // 12).astype(np.uint64)))]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    every = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert len(every) > 50 and groups(link_sets(np.concatenate(sets), bounds)) == groups(every)


def test_mix_reaches_targets(spark, docs):
    sizes = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"),
                                     (F.col("id") * 7 % 400).alias("size"))
    mixed = mix_sources(sizes).toPandas()
    assert len(mixed) == 3000 and mixed.copies.between(0, 2).all()
    total = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"))
    # Weights 3, 1, 2 for s1, s2 and no source: s1 stops at twice its size, no one else does.
    rest = 1.5 * total["size"].sum() - 2 * total["size"]["s1"]
    assert total.target["s1"] == 2 * total["size"]["s1"] or total.target["s1"] == pytest.approx(0.75 * total["size"].sum())
    assert total.target.sum() == pytest.approx(1.5 * total["size"].sum()) and rest > 0
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source, dropna=False).sum()
    assert (taken / total.target).between(0.98, 1.02).all()
    again = mix_sources(sizes.repartition(5)).toPandas()
    assert dict(zip(again.id, again.copies, strict=True)) == dict(zip(mixed.id, mixed.copies, strict=True))


def test_mix_repeats_documents(spark, docs):
    copies = mix_sources(docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")))
    wanted = {r.id: r.copies for r in copies.collect() if r.copies}
    mixed = repeat_documents(docs, "doc_id", copies)
    assert mixed.columns == docs.columns
    assert collections.Counter(r.doc_id for r in mixed.collect()) == wanted
    assert mix_sources(empty(spark).select(F.col("doc_id").alias("id"), "source", F.lit(1).alias("size"))).count() == 0


def test_mix_repeats_documents_with_a_shared_id(spark):
    rows = [(k % 40, prose(k, 20 + k % 5), f"s{k % 3}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id: long, text: string, source: string")
    copies = mix_sources(docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")))
    assert repeat_documents(docs, "doc_id", copies).count() == sum(r.copies for r in copies.collect())


def test_vectors_meet_those_of_their_length(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.01]), (3, [1.0, 2.0, 0.0, 0.0]), (4, [0.0, 0.0, 1.0, 0.0]), (5, [0.0, 0.0, 1.0, 0.01]), (6, [1.0])]
    found = near_vectors(spark.createDataFrame(rows, "id: long, v: array<double>"), "id", "v").collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}
    assert near_vectors(spark.createDataFrame([], "id: long, v: array<double>"), "id", "v").count() == 0


def test_pieces_equal_the_library(spark, docs, texts):
    prepare(spark)
    proto = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    odd = ["a  b\n c ▁d  ", " ", "  a", "a ", "▁ ▁a▁", "\U0001F600 \x00 x", *texts]
    rows = spark.createDataFrame(list(enumerate(odd)), "id: long, text: string")
    coded = rows.select("id", encoder(proto)("text").alias("ids"))
    for r in coded.select("id", "ids", decoder(proto)("ids").alias("text")).collect():
        assert r.ids == model.encode(odd[r.id] or "")
        assert r.text == model.decode(r.ids)


def test_toxicity_finds_held_out_examples(spark):
    # Made-up insults; the words exist in no language.
    bad = ["grobnik", "snurfel", "vaxtro"]
    rows = [(k, prose(k, 80) + (f" {bad[k % 3]} {bad[(k + 1) % 3]}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    examples = spark.createDataFrame(rows, "id: long, text: string, toxic: int")
    index = fit(examples.filter("id < 300"), "id", "text", "toxic")
    tests = examples.filter("id >= 300").union(spark.createDataFrame([(900, None, 0), (901, "", 0)], examples.schema))
    for r in toxicity(tests, index).collect():
        assert r.toxicity.predicted == r.toxic and 0 <= r.toxicity.score <= 1
        assert all(e.toxic == 1 for e in r.toxicity.evidence)
    assert toxicity(tests, fit(examples.limit(0), "id", "text", "toxic")).filter("toxicity.score > 0").count() == 0


def test_toxicity_knows_rare_and_punctuated_insults(spark):
    # Made-up insults; the words exist in no language. One of them is in 10 of 4000 examples.
    rows = [(k, f"{VOCABULARY[k % 30]} {VOCABULARY[k % 7]}" + ("" if k % 4 else " vaxtro" if k < 40 else " grobnik"), int(k % 4 == 0))
            for k in range(4000)]
    index = fit(spark.createDataFrame(rows, "id: long, text: string, toxic: int"), "id", "text", "toxic")
    asked = ["baron vaxtro", "baron grobnik***", "baron «Grobnik»…", "(vaxtro)", "baron ***", "…", "é"]
    found = by_id(toxicity(spark.createDataFrame(list(enumerate(asked)), "id: long, text: string"), index), "id")
    assert [found[k].toxicity.predicted for k in range(len(asked))] == [1, 1, 1, 1, 0, 0, 0]


def test_block_search_is_exact(spark):
    rows = [(k, " ".join(random.Random(k).choices(VOCABULARY[:12] if k % 2 else VOCABULARY[8:], k=12)), k % 2) for k in range(500)]
    index = fit(spark.createDataFrame(rows, "id: long, text: string, toxic: int"), "id", "text", "toxic")
    whole = np.zeros((len(index.words), len(index.ids)))
    for b, (terms, weights) in enumerate(index.blocks):
        whole[terms, b * 64:b * 64 + weights.shape[1]] = weights
    query = np.random.default_rng(1).random(len(index.words))
    place, near = index.nearest(query, 15)
    assert np.allclose(near, np.sort(query @ whole)[::-1][:15])


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "vwxyz ", "cc": "abxyz "}
    text = lambda name, k: "".join(random.Random(f"{name}{k}").choices(alphabets[name], k=200))
    rows = [(text(name, k), name) for name in alphabets for k in range(30)]
    trees = language.fit(spark.createDataFrame([*rows, (None, "aa"), ("abc", None)], "text: string, lang: string"), "text", "lang")
    asked = [(text(name, k), name) for name in alphabets for k in range(50, 60)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    for r in language.identify(spark.createDataFrame(asked, "text: string, wanted: string"), trees).collect():
        assert r.language.lang == r.wanted
    empty_texts = language.fit(spark.createDataFrame([("", "aa"), ("", "bb")], "text: string, lang: string"), "text", "lang")
    assert {r.language.lang for r in language.identify(spark.createDataFrame(asked, "text: string, wanted: string"), empty_texts).collect()} == {"und"}
    none = language.fit(spark.createDataFrame([], "text: string, lang: string"), "text", "lang")
    assert language.identify(spark.createDataFrame(asked, "text: string, wanted: string"), none).filter(
        "language.lang != 'und'").count() == 0


def test_code_lengths_are_complete():
    counts = np.ones((3, 1))
    gram = np.array([0x0A0A0A61, 0x0A0A6162, 0x0A616261], np.uint32)
    trees = language.build(["aa"], gram, counts)
    for context in (0x0A0A0A, 0x616261, 0x787878):
        every = (np.uint32(context) << np.uint32(8)) | np.arange(256, dtype=np.uint32)
        assert np.exp2(-trees.cost(every, language.ORDER)).sum() <= 1 + 1e-6


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(120, 16))
    rows = [*base, *(base[:60] + 0.02 * draw.normal(size=(60, 16))), *base[:5], *(3 * base[5:8])]
    values = [list(map(float, v)) for v in rows] + [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 3]
    found = by_id(near_vectors(spark.createDataFrame(list(enumerate(values)), "id: long, v: array<double>"), "id", "v"), "id")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.minimum(label, np.where(linked, label, len(rows)).min(1))
    for k in range(len(values)):
        wanted = (int(linked[k].sum()), int(label[k])) if k < len(rows) else (0, k)
        assert (found[k].n_links, found[k].component_id) == wanted, k


def test_main_text_by_host_consensus(spark):
    page = """<html><head><title>x</title></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><div class="story-{n} body"><h1>Head &amp; more</h1><p>First  <b>part</b>
    <p>Second<br>line {n}</p><script>var a = "</p>";</script><form>Join</form></div><div id="comments"><p>A comment of a reader
    that is longer than the whole article itself, as they often are</p></div><footer>&copy; x</footer></body></html>"""
    rows = [(k, f"https://a.example.org/{k}", page.replace("{n}", str(k))) for k in range(5)]
    rows += [(10, None, None), (11, "no url", ""), (12, "http://b.example.org", "plain &lt;text&gt; <b"), (13, "https://a.example.org/z", "<p>other")]
    found = {r.id: r.text for r in main_text(spark.createDataFrame(rows, "id: long, url: string, text: string"), "url", "text", "text").collect()}
    assert all(found[k] == f"Head & more\nFirst part\nSecond line {k}" for k in range(5))
    assert [found[k] for k in (10, 11, 12, 13)] == ["", "", "plain <text>", "other"]


def test_running_text_around_the_best_container_stays():
    body = "<p>" + "Body of the story. " * 9 + "</p>"
    post = f"<div class=post><h1><a href=/1>Title</a></h1><p>Lead</p><ul><li><a href=/t>Tag</a></ul><div class=entry>{body}</div><p>End</p></div>"
    wanted = ["Title", "Lead", ("Body of the story. " * 9).strip(), "End"]
    for path in (None, "/div.post/div.entry", "/div.other"):
        assert Page(post).text(path).split("\n") == wanted
    table = "<h2>Prices</h2><p>As of May.</p><table>" + "<tr><td>Bread<td>3" * 30 + "</table>"
    assert Page(table).text(None).startswith("Prices\nAs of May.\nBread\n3\n")


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "content-sidebar-wrap", "elementor-widget-container",
                                  "post comments-open", "right-sidebar", "widget"])
def test_layout_names_do_not_remove_the_article(name):
    aside = "<div class='sidebar widget-area'><p>Other news</p></div><div id=comments><p>" + "A comment. " * 50 + "</p></div>"
    for tag in ("article", "main", "div"):
        page = f"<body><div class='{name}'><{tag}><h1>Title</h1><p>The story is told here.</p></{tag}>{aside}</div></body>"
        assert Page(page).text(None) == "Title\nThe story is told here.", tag


STORY = "<p>" + "Body of the story. " * 9 + "</p>"
TOLD = ("Body of the story. " * 9).strip()
COLUMN = "<div class=col><h3>About</h3><p>A small paper from the north.</p></div>"


@pytest.mark.parametrize("page", [
    "<div class=text style='overflow:hidden' aria-hidden='false' data-role='menu'><h1>T</h1>{}</div>",
    "<svg/><div class=text><h1>T</h1>{}</div><svg><text>Logo</text></svg>",
    "<form id=page-form><div class=text><h1>T</h1>{}</div><form><p>Join us</p></form></form>",
    "<div class=wrap><div class=text><h1>T</h1>{}</div>" + COLUMN + "</div>",
    "<div class=wrap><h1>T</h1><div class=text>{}</div>" + COLUMN + "</div>",
    "<div class=wrap><div class=title><h1>T</h1></div><div class=text>{}</div>" + COLUMN + "</div>",
    "<table><tr><td class=text><h1>T</h1>{}<td class=col><p>A small paper from the north.</table>",
    "<div hidden><p>Not shown.</p></div><div class=text><h1>T</h1>{}</div>",
])
def test_page_kinds(page):
    assert Page(f"<body>{page.format(STORY)}</body>").text(None) == f"T\n{TOLD}"


def test_text_around_the_container_keeps_its_parts():
    page = f"<div class=post><h1>T</h1><div class=lead><p>Lead</p></div><div class=entry>{STORY}</div><blockquote><p>Quote</p></blockquote></div>{COLUMN}"
    assert Page(page).text(None) == f"T\nLead\n{TOLD}\nQuote"


def test_other_pages_of_the_host_find_a_short_article(spark):
    long = f"<body><div class=wrap><div class='text n{{}}'><h1>T</h1>{STORY}</div></div></body>"
    short = f"<body><div class=wrap><div class='text n7'><h1>T</h1><p>Short.</p></div><div class=col>{STORY}</div></div></body>"
    rows = [(k, "http://a.example/", long.format(k)) for k in range(3)] + [(3, "http://a.example/3", short), (4, "http://b.example/", short)]
    found = by_id(main_text(spark.createDataFrame(rows, "id: long, url: string, html: string"), "url", "html"), "id")
    assert [found[k].main_text for k in range(4)] == [f"T\n{TOLD}"] * 3 + ["T\nShort."]
    assert found[4].main_text == f"T\nShort.\n{TOLD}"  # no other page tells which of the two is the article


def test_deeply_nested_page_needs_little_memory():
    tracemalloc.start()
    text = Page("<div>" * 8000 + "x").text(None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == "x" and peak < 10_000_000


def test_chunks_with_equal_polynomial_hashes_are_told_apart():
    # The Thue-Morse word and its complement have the same polynomial hash modulo 2**64 for every odd base.
    word = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba")), f"{word} x {word}"]
    proto = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = ChunkTable(proto)
    assert table.encode(pa.array(texts)).to_pylist() == table.model.encode(texts)


def test_overlapping_license_finds():
    # Made-up finds: first word, last word, share, template, matched shingles.
    finds = [(k * 3, k * 3 + 4, 1.0, 0, 3 + k % 5) for k in range(300)]
    kept = []
    for f in sorted(finds, key=lambda f: (-f[4], -f[2], f)):
        if all(f[1] < k[0] or f[0] > k[1] for k in kept):
            kept.append(f)
    assert _strongest(finds) == sorted(kept)


def test_archives_round_trip(spark):
    rows = [(k, f"http://x.example/{k}\né", None if k == 3 else "page " + "é" * (k % 4) * 1000) for k in range(20)]
    pages = spark.createDataFrame(rows, "id: long, url: string, html: string")
    index = archives.write_archives(pages, "id", "url", "html")
    stored, last = {k: (h or "").encode() for k, _, h in rows}, {}
    for k, payload in stored.items():
        last[payload] = k
    found = by_id(archives.read_archives(spark, index), "id")
    assert len(found) == len(rows)
    for k, payload in stored.items():
        r, holder = found[k], last[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == k else ("revisit", holder))
    for r in index.collect():
        head, _, payload, _ = archives.parse_record(archives.read_record(r.file, r.frame_at, r.start, r.length), 0)
        assert head["WARC-Record-ID"] == f"<urn:record:{r.id}>" and payload == (stored[r.id] if last[stored[r.id]] == r.id else b"")
    assert archives.read_archives(spark, archives.write_archives(pages.limit(0), "id", "url", "html")).count() == 0


def test_license_statements(spark):
    rows = [(0, prose(1, 50) + "\nReleased under the MIT License.\n" + prose(2, 50)), (1, "licensed under the GNU General Public License, version 3"),
            (2, prose(3, 200)), (3, None), (4, ""), (5, "Released under the MIT License. " + prose(9, 20) + " Released under the MIT License.")]
    found = {r.id: r.licenses for r in license_statements(spark.createDataFrame(rows, "id: long, text: string")).collect()}
    assert [[x.license for x in found[k]] for k in range(6)] == [["MIT"], ["GPL-3.0"], [], [], [], ["MIT", "MIT"]]
    assert (found[0][0].first_word, found[0][0].last_word) == (50, 54)
