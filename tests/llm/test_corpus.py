"""The text corpus operators against plain Python, on small tables with odd rows."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netfold.llm import (chat, components, decontaminate, exact_dedup, language, near_dedup, packing, page_text, quality,
                         url_rules, warc)

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, hash string, decided string"
LONG = " ".join(f"word{i}" for i in range(30_000))


def doc(key, text):
    return key, text, None, "src", None, 5, "clash", "clash"  # the last three columns clash with names used inside


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " ", "one", "a b", "a b", LONG, LONG + " end", "É ß\tx\n", "é ß\tx\n", "<|endoftext|> 🙂 . . ."]
    return spark.createDataFrame([doc(i, t) for i, t in enumerate(texts)] + [doc(None, "no id"), doc(4, "a b")], DOCS).cache()


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where("false")


def near_texts():
    """Groups of near copies at many distances, and texts that share only a passage."""
    draw = np.random.default_rng(7)
    word = lambda: f"w{draw.integers(5000)}"
    passage = [word() for _ in range(40)]
    out = []
    for size in (6, 12, 25, 60, 150, 700):
        for _ in range(4):
            first = [word() for _ in range(size)]
            for changes in (0, 0, 1, size // 40, size // 20, size // 12, size // 9):
                own = list(first)
                for at in draw.integers(0, size, changes):
                    own[at] = word()
                out.append(" ".join(own))
    return out + [" ".join(passage + [word() for _ in range(n)]) for n in (3, 5, 8, 20, 40) for _ in range(6)]


def test_near_duplicates_match_all_pairs(spark, odd, nothing):
    texts = near_texts()
    sets = [frozenset(zip(w, w[1:])) for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, shingle=2).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    rows = sorted(map(tuple, near_dedup.near_duplicates(odd).collect()), key=str)
    assert len(rows) == 13 and (None, 1, None, False) in rows
    assert {r[0]: r[2] for r in rows if r[0] is not None} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 129)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(10, 41)} == {10} and {got[i] for i in (5, *range(100, 130))} == {5}


def test_exact_copies_even_when_hashes_clash(odd, nothing):
    for digest in (exact_dedup.text_hash, lambda t: F.length(t) % 2):
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256[:8]) for r in
               exact_dedup.mark_copies(odd, keep="largest", digest=digest).collect()}
        empty, ab = (hashlib.sha256(t).hexdigest()[:8] for t in (b"", b"a b"))
        assert {g for g in got if g[4] in (empty, ab)} == {
            (0, 1, 2, False, empty), (1, 1, 2, True, empty), (4, 5, 3, False, ab), (5, 5, 3, True, ab)}
        assert len(got) == 12
    assert exact_dedup.distinct_texts(odd).count() == 10
    assert exact_dedup.mark_copies(nothing).count() == exact_dedup.distinct_texts(nothing).count() == 0


def test_an_id_may_have_several_texts(spark):
    rows = [(1, "x"), (2, "x"), (2, "y"), (2, "y"), (3, ""), (3, None), (None, "x"), (None, "z")]
    got = exact_dedup.distinct_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "z"), (1, "x"), (2, "y"), (3, "")]


def test_benchmark_passages_word_by_word(spark, odd, nothing):
    item = [f"b{i}" for i in range(20)]
    items = [(1, " ".join(item)), (2, "Short one"), (3, None), (4, "..."), (5, " ".join(item))]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([
        (1, " ".join(["x"] * 9 + item[2:15] + ["y"])), (2, " ".join(item[:12])), (3, "a SHORT, one! b"), (4, None),
        (5, " ".join(item[7:] + item[:13])), (6, "short")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, items).collect()}
    assert got == {1: (23, 13, [1, 5]), 2: (12, 0, []), 3: (4, 2, [2]), 4: (0, 0, []), 5: (26, 26, [1, 5]), 6: (1, 0, [])}
    assert decontaminate.find_passages(odd, items).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(odd, items.where("false")).count() == 13
    assert decontaminate.find_passages(nothing, items).count() == 0


def test_benchmark_items_may_share_an_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcdef"]
    items = spark.createDataFrame([(0 if i < 3 else None, t) for i, t in enumerate(texts)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, items).collect()}
    assert got == {i: (20, [0 if i < 3 else None]) for i in range(6)}


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_packing_keeps_every_token_once(odd, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    docs = odd.where("doc_id <> 4").withColumn("text", F.when(F.col("doc_id") == 2, F.repeat(F.lit(" "), 1_000_000)).otherwise(F.col("text")))
    rows = packing.pack(docs, TOKENIZERS).collect()
    for key, text in docs.select("doc_id", "text").collect():
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert total <= 1024 and total & (total - 1) == 0
    plain.encode_special_tokens = False
    for text in ("<|endoftext|>", "a <|endoftext|>b", "no controls", ""):
        assert packing.token_ids(text, TOKENIZERS, controls=True).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert packing.pack(nothing, TOKENIZERS).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_chat_round_trip(spark):
    # Made-up turns that imitate template markers, plain and already escaped.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> <\\|done|> [\INST] \ <", "<|turn|><|endoftext|>", None, "", " " * 1_000_000 + "é\n"]
    turns = spark.createDataFrame([(1, i, ("user", "assistant", None)[i % 3], t) for i, t in enumerate(texts)] + [(None, None, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    got = chat.read_turns(chat.format_turns(turns, TOKENIZERS), TOKENIZERS).where("conv_id = 1").orderBy("turn").collect()
    assert [r.text for r in got] == [t or "" for t in texts]
    assert [r.loss_text for r in got] == [(t or "") if i % 3 == 1 else "" for i, t in enumerate(texts)]
    assert not any(c in chat.escape(t or "") for c in chat.CONTROL for t in texts)
    whole = {r.conv_id: r for r in chat.formatted_conversations(turns, TOKENIZERS).collect()}
    assert whole[1].n_turns == 6 and whole[None].n_turns == 1
    assert whole[1].loss_sha256 == hashlib.sha256("".join(r.loss_text for r in got).encode()).hexdigest()
    assert chat.formatted_conversations(turns.where("false"), TOKENIZERS).count() == 0


def test_languages_of_mixed_text(spark, odd, nothing):
    stems = {"aa": ["lorin", "tesk", "vandor"], "bb": ["ümel", "kroft", "zigga"], "cc": ["привет", "дом", "река"]}
    say = lambda lang, n: " ".join(stems[lang][i * i % 3] for i in range(n))
    model = language.train(spark.createDataFrame([(say(k, 50), k) for k in stems] + [(None, "aa"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, say("aa", 30) + " " + say("bb", 20)), (2, "дом"), (3, "12 !"), (4, None), (5, say("bb", 3))],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "cc", "und", "und", "bb"]
    assert [(s["lang"], s.words) for s in got[1].spans] == [("aa", 30), ("bb", 20)]
    # Punctuation and digits of a script are no letters; letters of an unknown script are.
    signs = {r.text: r.lang_pred for r in language.identify(spark.createDataFrame([(t, t) for t in ("。。。", "× ÷", "١٢٣", "", "ꙮ")], "doc_id string, text string"), model)
             .withColumnRenamed("doc_id", "text").collect()}
    assert {t for t, lang in signs.items() if lang == "und"} == {"。。。", "× ÷", "١٢٣", ""} and signs["ꙮ"] in stems
    assert language.identify(odd, model).count() == 13 and language.identify(nothing, model).count() == 0
    empty = language.train(nothing)
    assert {r.lang_pred for r in language.identify(odd, empty).collect()} == {"und"}


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(3)
    scores, offsets = draw.normal(size=(12, 3)).astype(np.float32), np.array([0, 5, 5, 6, 12])
    labels = language.viterbi(scores, offsets, 1.0)
    value = lambda path, s: sum(s[i, x] for i, x in enumerate(path)) - sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(offsets, offsets[1:]):
        own = scores[a:b]
        best = max((value(p, own) for p in np.ndindex(*[3] * len(own))), default=0)
        assert value(labels[a:b], own) == pytest.approx(best, abs=1e-4)


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a.example/ü x\n", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 9999), (5, "u", "é" * 9999)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    for name, frame in (("some", pages), ("none", pages.where("false"))):
        warc.write_archives(frame, f"{scratch_dir}/{name}")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, f"{scratch_dir}/some").collect())
    sha = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    assert got == [(1, "response", None, 8, sha("<p>x</p>")), (2, "revisit", 1, 8, sha("<p>x</p>")), (3, "response", None, 0, sha("")),
                   (4, "revisit", 3, 0, sha("")), *[(5, "response", None, 19998, sha("é" * 9999))] * 2]


def test_url_rules_match_plain_python(spark):
    urls = ["http://WWW.Example.com/en/x?q", "http://example.com/en", "https://a.net/fr/#x", "x.net/fr/", None, "http://net", "a://b.example.com/en/y://z",
            "http://notexample.com/en/1", "http://example.org/", "http://a.net/fr/", "http://a.net/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")

    def judged(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = url_rules.judge(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [judged(u) for u in urls]
    assert url_rules.judge(pages, rules.where("false")).where("rule is null").count() == len(urls)


def test_main_text_without_boilerplate(spark):
    # Invented pages of two hosts, one without an article element.
    one = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>Accept</div>"
           "<article><h1>Head &amp; tail</h1><p>First <b>bold</b><br>line<p>Second{}</article><section id=comments><article><p>Nice!</p></article></section>"
           "<footer>&copy;</footer></body></html>")
    two = "<body><div class=menu><a>Go</a></div><div class=c{0}><p>A long enough text, number {0}.</p><p>More &lt; text</p></div><form>Name</form></body>"
    pages = [(i, "http://one.example/", one.format(i)) for i in range(3)] + [(i, "http://two.example/", two.format(i)) for i in (10, 11)]
    pages += [(20, None, None), (21, "http://one.example/", ""), (22, "http://one.example/", "<article><p>cut &am")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got == {**{i: f"Head & tail\n\nFirst bold line\n\nSecond{i}" for i in range(3)},
                   **{i: f"A long enough text, number {i}.\n\nMore < text" for i in (10, 11)}, 20: "", 21: "", 22: "cut &am"}
    assert page_text.extract(pages.where("false")).count() == 0


@pytest.mark.parametrize("tag", ["<p title=it's>", '<p class="a"">', "<p 'x>", '<p title = "a > b">', "<p title=a=\"b>", '<p title="open>', "</ p>", "<p title=>"])
def test_tags_end_where_browsers_end_them(tag):
    # Made-up tags, most with a stray quote.
    for after in ("", "<p>it's", "<p>it's late</p><p>isn't it"):
        texts = [text for _, text, _ in page_text.blocks(f"<div>One{tag}Two</div>{after}")]
        assert "".join(texts) == "OneTwo" + "".join(re.findall(r">([^<]+)", after))


def test_one_word_on_an_element_does_not_hide_the_article():
    # Invented pages.
    long, thread = "<h1>Head</h1><p>A text that is most of its page.</p>", "<p>A reply that is longer than all of the text above it, by far.</p>"
    text = "Head\n\nA text that is most of its page."

    def alone(html):
        return page_text.main_text(html, set())

    for tag in ('body class="has-sidebar"', 'article class="comments-open"', "form id=all", 'div style="overflow:hidden"', 'div title="The hidden valley"',
                'div class="widget" data-x="display:none"', "div class=comments", "div aria-hidden=true"):
        assert alone(f"<nav>Menu</nav><{tag}>{long}<div class=sidebar>Aside</div></{tag.split()[0]}><footer>End</footer>") == text, tag
    assert alone("<div class=comments><p>Only this</p></div><footer>End</footer>") == "Only this"
    for tag in ("div hidden", 'div style="color:red; display: none"', "div style=visibility:hidden", "div id=comments", "div class=comment-list"):
        assert alone(f"<div>{long}</div><{tag}>{thread}</div>") == text, tag
    # Of one host's pages only a few have the name, and other text of theirs is in the article's slots.
    pages = [f"<main><p>By A. Writer</p><article class={name}>{long}</article></main>" for name in ("open", "open", "open", "comments-open")]
    host = page_text.page_template(list(page_text.blocks(pages[0])))
    for page in pages[1:]:
        page_text.merge(host, page_text.Template.unpacked(page_text.page_template(list(page_text.blocks(page))).packed()))
    assert page_text.main_text(pages[-1], set(page_text.article_slots(host))) == "By A. Writer\n\n" + text


def test_deeply_nested_pages_keep_their_text(spark):
    # Made-up pages with far more nested elements than any real one.
    words = [f"word{i}" for i in range(2_000)]
    deep = "<div>" * 100_000 + "<p>The text of the page.</p>" + "</div>" * 100_000
    steps = "<article>" + "".join(f"<div>{w}" for w in words) + "</section>" * 1000 + "<li>end"
    other = "<x>" * 20_000 + "<li>item</li>" * 20_000
    nested = "<body>" + "<div class=a>" * 700 + "<nav>Menu</nav><article><h1>Head</h1><p>Some text</article>" + "</div>" * 700 + "<footer>End</footer>"
    pages = spark.createDataFrame([(i, f"http://h{i}.example/", h) for i, h in enumerate((deep, steps, other, nested))], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert got == {0: "The text of the page.", 1: "\n\n".join([*words, "end"]), 2: "\n\n".join(["item"] * 20_000), 3: "Head\n\nSome text"}


def test_random_names_and_built_pages(spark):
    """Pages put together from known parts, against those parts; on one host every page has class names of its own."""
    draw = np.random.default_rng(11)

    def sentence(n):
        return " ".join(f"w{x}" for x in draw.integers(0, 999, n))

    def name():
        return "".join(draw.choice(list("bcdfgkmnpqrtvxz"), 7))

    rows, want = [], {}
    for i in range(900):
        host, texts = i % 3, [sentence(draw.integers(12, 40)) for _ in range(draw.integers(1, 6))]
        names = [name() for _ in range(4)] if host == 2 else ["page", "inner", "text", "item"]
        listed = draw.random() < 0.5
        body = "".join(f"<p class={names[2]}>{t}</p>" for t in texts)
        if listed:
            texts += [sentence(9), "see this", sentence(9)]
            body += f"<ul><li>{texts[-3]}</li><li class={names[3]}><a href=/x>see this</a></li><li>{texts[-1]}</li></ul>"
        menu = "<ul>" + "<li><a href=/>Go there</a></li>" * int(draw.integers(2, 6)) + "</ul>"
        rows.append((i, f"http://host{host}.example/{i}", f"<body><nav>{menu}</nav><div class={names[0]}>{menu}<div class={names[1]}>{body}</div></div><footer>End</footer>"))
        want[i] = "\n\n".join(texts)
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert {i for i in want if got[i] != want[i]} == set()
    slots = {r.host: len(r.slots) for r in page_text.infer_templates(spark.createDataFrame([(r[1].split("/")[2], r[2]) for r in rows], "host string, html string")).collect()}
    assert slots["host2.example"] == 0 < slots["host0.example"] < 10


def test_quality_learns_from_few_labels(spark, odd, nothing):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        words = [f"w{draw.integers(300)}" for _ in range(40)] + ["dreadful!!"] * bad
        rows.append((i, " ".join(draw.permutation(words)), "xx", "good site" if draw.random() < (0.2 if bad else 0.8) else "bad site", 200))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    held = quality.score_quality(docs, labels).where("doc_id >= 300").collect()
    assert np.mean([r.accepted == (r.doc_id % 3 != 0) for r in held]) > 0.95
    assert quality.score_quality(odd, labels).count() == 13 and quality.score_quality(nothing, labels).count() == 0
    assert quality.score_quality(odd, labels.where("false")).where("accepted").count() == 13


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_stages_take_odd_and_empty_tables(spark, odd, nothing, data_dir):
    import corpus_pipeline

    for docs in (odd, nothing):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, f"{data_dir}/sf0.001")
            assert name == "packing" or out.columns == docs.columns
            assert out.count() >= (docs is odd)
