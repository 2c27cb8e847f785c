"""Each operator against a plain version of itself, on small tables that the tests make up.

The rows include nulls, empty texts, repeated rows, repeated ids and columns with clashing names.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import decontamination, language, main_text, mixing, near_duplicates, neighbours, quality, repeats, warc
from encore.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(None, "x y z"), (90, None), (91, ""), (92, " \n\t"), (93, "one"), (93, "one"), (93, "another text with this id")]


@pytest.fixture(scope="module")
def passages():
    """Made-up texts: some copied, some changed a little, some sharing a long passage."""
    r = random.Random(4)
    words = ["".join(r.choices("abcdefg", k=r.randint(1, 6))) for _ in range(3000)]
    texts = [r.choices(words, k=r.randint(1, 120)) for _ in range(30)]
    shared = r.choices(words, k=20)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(30 + i, " ".join(t)) for i, t in enumerate(texts[:10])]
    rows += [(40 + i, " ".join(["new", *t, "end"])) for i, t in enumerate(texts[5:20])]
    rows += [(60 + i, " \n".join(t[:5] + shared + t[5:9])) for i, t in enumerate(texts[:8])]
    return rows + ODD


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "src") for r in rows], "doc_id long, text string, hash int, source string")


def test_near_duplicates_equal_brute_force(spark, passages):
    sets = []
    for _, text in passages:
        w = WORD.findall(text or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets if a and b) - 1 if a else None for a in sets]
    found = near_duplicates.classes(frame(spark, passages)).collect()
    assert len(found) == len(passages)
    expected = sorted((p[0] or -1, n) for p, n in zip(passages, links) if n is not None)
    assert sorted((r["doc_id"] or -1, r["n_links"]) for r in found if r["doc_id"] not in (90, 91, 92)) == expected
    kept = near_duplicates.keep_one(frame(spark, passages))
    assert kept.columns == ["doc_id", "text", "hash", "source"]
    assert kept.count() == found_classes(found)


def test_large_near_duplicate_groups_in_blocks(spark, monkeypatch):
    """A chain of made-up texts, each a little unlike the one before, cut into many small blocks."""
    r = random.Random(8)
    text, rows = [f"w{r.random()}" for _ in range(80)], []
    for i in range(120):
        text[r.randrange(80)] = f"new{i}"
        rows.append((i, " ".join(text)))
    rows += [(200 + i, rows[i][1]) for i in range(0, 120, 7)]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(76)} for _, t in rows]
    expected = sorted((i, sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1) for (i, _), a in zip(rows, sets))
    for sizes in ({}, {"SIGNED": 20, "BLOCK": 15, "SPREAD": 10}, {"BLOCK_BYTES": 5000}):
        for name, value in sizes.items():
            monkeypatch.setattr(near_duplicates, name, value)
        found = near_duplicates.classes(frame(spark, rows)).collect()
        assert sorted((r["doc_id"], r["n_links"]) for r in found) == expected
        assert found_classes(found) == 1


def test_similarity_follows_from_differences():
    r = np.random.default_rng(5)
    sets = [set(r.choice(60, r.integers(1, 60), replace=False).tolist()) for _ in range(40)]
    unlike = [np.array(sorted(s ^ sets[0]), np.uint64) for s in sets]
    found = near_duplicates.similar_pairs(np.array([len(s) for s in sets]), unlike, 0.4)
    assert (found == [[a is not b and len(a & b) >= 0.4 * len(a | b) for b in sets] for a in sets]).all()


def found_classes(rows) -> int:
    return len({bytes(r["component"]) for r in rows})


def test_repeated_passages_equal_brute_force(spark, passages):
    first: dict = {}
    words = [(2**63 if i is None else i, WORD.findall(t or "")) for i, t in passages]
    for i, w in words:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expected = []
    for i, w in words:
        cut = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected.append((i, [x for k, x in enumerate(w) if k not in cut]))
    kept = repeats.remove(frame(spark, passages)).collect()
    assert sorted((2**63 if r["doc_id"] is None else r["doc_id"], WORD.findall(r["text"] or "")) for r in kept) == sorted(expected)
    clashing = ["id", "key", "edges", "_id", "row"]
    more = frame(spark, passages).selectExpr("*", *[f"concat(doc_id, '{c}') {c}" for c in clashing])
    kept = repeats.remove(more).collect()
    assert sorted((2**63 if r["doc_id"] is None else r["doc_id"], WORD.findall(r["text"] or "")) for r in kept) == sorted(expected)
    assert all(r[c] == (r["doc_id"] and f"{r['doc_id']}{c}") for r in kept for c in clashing if r["doc_id"] != 0)


def test_copies_of_whole_texts_go_and_short_ones_stay(spark):
    long, short = " ".join(f"w{i}" for i in range(13)), " ".join(f"w{i}" for i in range(12))
    rows = [(5, long), (3, long), (3, long), (None, long), (None, long), (4, short), (6, short), (7, f"{long} more"), (8, None), (9, None)]
    found = repeats.find(frame(spark, rows)).collect()
    spans = {(r["doc_id"], r["text"]): [list(s) for s in r["repeated_spans"]] for r in found}
    assert len(found) == len(rows)
    assert {k for k, s in spans.items() if s} == {(5, long), (None, long), (7, f"{long} more")}
    assert all(s == [[0, 13]] for s in spans.values() if s)


def test_benchmark_text_goes_and_other_text_stays(spark, passages):
    item = "This is, a made-up QUESTION with more than ten words in its text"
    docs = [*passages, (200, f"before {item.lower().replace(',', '')} after " + "w " * 30), (201, item), (202, "this is a made up question")]
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "!?")], "item_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in decontamination.remove(frame(spark, docs), bench).collect()}
    assert kept[200].split() == ["before", "after", *["w"] * 30]
    assert 201 not in kept
    assert kept[202] == "this is a made up question"
    assert all(kept[i] == t for i, t in passages if i is not None and i != 93)
    one_at_a_time = decontamination.mark(frame(spark, docs), bench, block_windows=1)
    whole = decontamination.mark(frame(spark, docs), bench)
    assert sorted(map(str, one_at_a_time.collect())) == sorted(map(str, whole.collect()))


def test_mix_meets_targets_and_agrees_with_itself(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(1, 40), r.choice(["a", "b", "c", None])) for i in range(600)] + [(7, None, "a"), (7, None, "a"), (None, "w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    for source in ("a", "b", "c", None):
        own = [m for m in mixed if m["source"] == source]
        assert abs(sum(m["taken"] for m in own) - own[0]["target"]) <= 40
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_archive_round_trip(spark):
    long = "<p>é" + "x" * 1200
    rows = [(1, "http://b.example/1", long), (2, "http://a.example/a b\r\n%41", long), (3, None, None), (4, "http://a.example/", "\r\n\r\nWARC/1.1\r\n"), (None, "u", long)]
    path = fresh_dir(spark, "archive")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    warc.build_index(spark, path, f"{path}-index")
    found = {r["page_id"]: r.asDict() for r in warc.captures(spark, f"{path}-index").collect()}
    assert {k: v["url"] for k, v in found.items()} == {r[0]: r[1] for r in rows}
    assert [found[k]["record_type"] for k in (1, 2, 3, 4, None)] == ["revisit", "response", "response", "response", "revisit"]
    assert found[1]["refers_to"] == found[None]["refers_to"] == 2
    urls = spark.createDataFrame([("http://a.example/",), ("http://nowhere.example/",), (None,), ("http://a.example/",)], "url string")
    captures = warc.lookup(spark, f"{path}-index", urls)
    assert {r["page_id"]: bytes(r["payload"]) for r in warc.fetch(captures).collect()} == {3: b"", 4: rows[3][2].encode()}
    whole = warc.read_records(spark, path, with_payload=True).collect()
    assert {r["page_id"]: bytes(r["payload"]) for r in whole if r["record_type"] == "response"} == {k: (rows[k - 1][2] or "").encode() for k in (2, 3, 4)}


def test_only_blocks_that_can_hold_a_url_are_unpacked(spark):
    pages = spark.range(400).selectExpr("id page_id", "concat('http://h', id % 40, '.example/', id div 100) url", "'<p>' html")
    path = fresh_dir(spark, "archive")
    warc.write(pages, path)
    warc.build_index(spark, path, f"{path}-index", block_lines=10)
    directory = spark.read.parquet(f"{path}-index/directory").select("first", "last").orderBy("last").toArrow()
    assert directory.num_rows >= 40
    key = "example,h7)/3"
    known = spark.sparkContext.broadcast(directory)
    found = next(warc._search(known)(iter([pa.RecordBatch.from_pydict({"key": [key]})]))).to_pylist()
    assert found == [r for r in directory.to_pylist() if r["first"] <= key <= r["last"]] and 1 <= len(found) <= 3
    urls = pages.where("page_id % 40 in (7, 11)")
    hits = warc.fetch(warc.lookup(spark, f"{path}-index", urls, directory_rows=7))
    assert sorted(r["page_id"] for r in hits.collect()) == sorted(r["page_id"] for r in urls.collect())


def test_neighbours_of_few_vectors_are_exact(spark):
    r = random.Random(1)
    vectors = [[r.gauss(0, 1) for _ in range(4)] for _ in range(60)]
    rows = list(enumerate(vectors)) + [(60 + i, vectors[0]) for i in range(8)]
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan")] * 4), (104, [float("inf"), 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for x in sorted(neighbours.search(df, df, k=5).collect(), key=lambda x: (x["query_id"], x["rank"])):
        found.setdefault(x["query_id"], []).append(x["vec_id"])
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    assert found == {i: sorted((j for j, _ in rows if j != i), key=lambda j: (-round(dot(v, dict(rows)[j]), 9), j))[:5] for i, v in rows}


def test_neighbours_over_many_blocks(spark, monkeypatch):
    """Clusters of vectors in 40 blocks: windows are narrow, and nearly all neighbours are found."""
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    monkeypatch.setattr(neighbours, "HELD_QUERIES", 60)
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(80, 16)).repeat(50, 0) + r.normal(size=(4_000, 16)) * 0.2) * r.uniform(0.9, 1.1, (4_000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(df, df.where("vec_id % 20 = 0"), k=10).collect()
    assert len(found) == 2_000
    right = 0
    for q in range(0, 4_000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        right += len({x["vec_id"] for x in found if x["query_id"] == q} & set(np.argsort(-scores)[:10].tolist()))
    assert right >= 0.9 * 2_000


def test_the_best_of_a_stream_are_those_of_the_whole():
    r = np.random.default_rng(5)
    vectors, ids = r.integers(-2, 3, (500, 3)).astype(float), r.permutation(500)
    best = neighbours._Best(vectors[:20], 7)
    for at in range(0, 500, 9):
        best.see(vectors[at : at + 9], ids[at : at + 9])
    for q in range(20):
        scores = vectors @ vectors[q]
        assert best.ids[best.rows == q].tolist() == ids[np.lexsort((ids, -scores))][:7].tolist()


def test_main_text_of_pages_without_a_marked_article(spark):
    page = (
        '<html><body><div class="menu"><a href=x>Home</a></div><div id="content"><h1>Big &amp; new</h1><p>One <i>two</i>\n three.</p>'
        '<div class="advert">Buy</div><p>Four five six.</p></div><div class="comments"><p>first!</p></div><footer>us</footer>'
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r["page_id"]: r["main_text"] for r in main_text.extract(df).collect()} == {1: "Big & new One two three. Four five six.", 2: "", 3: ""}


def test_sections_of_an_article_stay_and_markup_goes():
    page = (
        '<body><div class="sidebar-left">menu</div><article><p title=don\'t>One</p><section class="related-work"><p data-x="a>b">two</p></section>'
        '<div class="notice">cookies!</div><p>5 < 6</p><script>if (a<b) "</p>"</script></article><div id=comment-list>first!</div>'
    )
    assert main_text.main_text(page, {}) == "One two 5 < 6"


def test_weights_decide_where_no_article_is_marked():
    page = "<body><table><tr><td>cell cell cell</td></tr></table><div>" + "<hr>" * 40 + "</div><p>word word</p>"
    assert main_text.main_text(page, {}) == "cell cell cell"
    assert main_text.main_text(page, {"any td text": -2.0}) == "word word"


@pytest.mark.parametrize("piece", ["<a ", '<p x="', "<p x='>", "<!--", "<", "</", "<script>", "<p =", "<b>", "< ="])
def test_broken_pages_take_no_longer(piece):
    page = f"<p>text</p>{piece * (1_000_000 // len(piece))}"
    began = time.process_time()
    main_text.main_text(page, {})
    assert time.process_time() - began < 20


def test_languages_of_texts_without_letters_and_of_long_ones():
    r = random.Random(8)
    stems = {"aa": ["lor", "mip", "sun", "dol"], "bb": ["lor", "mip", "oun", "gvi"]}
    text = lambda lang, n: " ".join("".join(r.choices(stems[lang], k=2)) for _ in range(n))
    known = language.Classifier({lang: text(lang, 5_000).encode() for lang in stems})
    assert [known.classify(t) for t in ("½ ²", "①", "12 !", None)] == [(None, 0.0)] * 4
    short, long = known.classify(text("aa", 300)), known.classify(text("aa", 300_000))
    assert short[0] == long[0] == "aa" and long[1] >= language.MIN_MARGIN


def test_copies_do_not_fill_the_sample(spark):
    rows = [("copied " * 9, "aa")] * 50 + [(f"own{i} text", "aa") for i in range(5)]
    learned = language.learn(spark.createDataFrame(rows, "text string, lang string"), sample_docs=6)
    assert learned["aa"].count(b"own") == 5


def test_classifiers_on_held_out_texts(spark):
    r = random.Random(3)
    stems = {"aa": ["lor", "mip", "sun", "dol"], "bb": ["kre", "tsch", "oun", "gvi"]}
    text = lambda lang: " ".join("".join(r.choices(stems[lang], k=2)) for _ in range(60))
    known = spark.createDataFrame([(text(lang), lang) for lang in stems for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(text(lang), lang) for lang in stems for _ in range(20)] + [(None, None), ("12 !", None)], "text string, lang string")
    assert all(x["lang_best"] == x["lang"] for x in language.identify(docs, language.learn(known)).collect())

    good = [text("aa") for _ in range(60)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    train = lambda texts, labels: quality.train([quality.drawn_chunks(t) for t in texts], labels)
    net = train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    scored = quality.score(spark.createDataFrame([(t, 1) for t in good[40:]] + [(t, 0) for t in bad[40:]] + [(None, None)], "text string, label int"), net)
    assert all((x["quality_score"] >= 0.5) == bool(x["label"]) for x in scored.collect() if x["label"] is not None)
    few = train(good[:12] + bad[:4], [1] * 12 + [0] * 4)
    assert all(few.score(t) >= 0.7 for t in good[40:])


def test_quality_is_learned_from_long_texts(spark):
    """Made-up labelled texts, all bad ones as long as a chapter."""
    r = random.Random(5)
    text = lambda n: " ".join("".join(r.choices(["lor", "mip", "sun", "dol"], k=2)) for _ in range(n))
    spoiled = lambda t: t.upper().replace(" ", "!! ")
    rows = [(i, text(1500 if i % 2 else 60), 1) for i in range(20)] + [(20 + i, spoiled(text(1500)), 0) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.learn(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert all(network.score(text(n)) >= 0.7 for n in (60, 1500, 5000))
    assert all(network.score(spoiled(text(n))) < 0.5 for n in (60, 1500, 5000))


def test_labels_of_one_kind_keep_every_text(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)] + [(None, None)], "doc_id long, text string")
    for label in (0, 1, None):
        labels = docs.selectExpr("doc_id", f"cast({'null' if label is None else label} as int) quality")
        with pytest.warns(UserWarning, match="every text will score 1"):
            network = quality.learn(docs, labels)
        assert {r["quality_score"] for r in quality.score(docs, network).collect()} == {1.0}


def test_mixed_documents_are_those_of_the_mix_with_all_their_columns(spark):
    r = random.Random(7)
    rows = [(i, "w " * r.randint(0, 40), r.choice(["a", "b", "c", None]), f"p{i}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place string")
    found = {m["doc_id"]: m["copies"] for m in mixing.mix(docs, max_repeats=3).collect() if m["copies"]}
    mixed = mixing.mixed_documents(docs, max_repeats=3)
    assert mixed.columns == [*docs.columns, "copies"]
    assert {m["doc_id"]: m["copies"] for m in mixed.collect()} == found
    assert all(m["place"] == f"p{m['doc_id']}" for m in mixed.collect())


@pytest.mark.parametrize(
    "apply",
    [near_duplicates.classes, near_duplicates.keep_one, repeats.remove, mixing.mix, mixing.mixed_documents],
)
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(frame(spark, [])).count() == 0
