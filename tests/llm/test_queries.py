"""The jobs over whole tables against plain Python versions: folds, digests and columns included."""

import re
from collections import Counter, defaultdict
from hashlib import sha1, sha256
from math import log10
from zlib import crc32

import pytest

from encore.llm import queries
from encore.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return [(r["doc_id"], r["text"], r["source"]) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text", "source").collect()]


def test_archive_pages(spark, odd_dir):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in read_table(spark, odd_dir, "pages").collect()]
    keeper = {}
    for page_id, data in pages:
        keeper[data] = max(page_id, keeper.get(data, page_id))
    want = []
    for page_id, data in pages:
        again = len(data) >= 1000 and keeper[data] != page_id
        want.append((page_id, len(data), sha1(data).hexdigest(), "revisit" if again else "response", keeper[data] if again else None))
    found = queries.archive_pages(spark, odd_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_remove_repeats(spark, odd_dir, docs):
    words, first = [(i, WORD.findall(t or "")) for i, t, _ in docs], {}
    for i, w in words:
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, w in words:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want.append((i, len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()))
    assert sorted(map(tuple, queries.remove_repeats(spark, odd_dir).collect())) == sorted(want)


def test_benchmark_overlap(spark, odd_dir, docs):
    windows = defaultdict(set)
    for r in read_table(spark, odd_dir, "benchmark").collect():
        w = PLAIN.findall(lower(r["text"]))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(r["item_id"])
    sizes, want = {len(w) for w in windows}, []
    for i, text, _ in docs:
        w, hit, items = PLAIN.findall(lower(text)), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if (key := tuple(w[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[key]
        listed = ",".join(sorted(str(x) for x in items if x is not None))
        want.append((i, len(w), len(hit), len(items - {None}), sha256(listed.encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, queries.benchmark_overlap(spark, odd_dir).collect())) == sorted(want)


def test_mix_sources(spark, odd_dir, docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(sizes.values())
    # targets above their source's limit stop there, and what is left goes to the others by weight
    while over := [s for s in sizes if s not in target and left * weight[s] / sum(w for x, w in weight.items() if x not in target) > 2 * sizes[s]]:
        target |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    rest = sum(w for s, w in weight.items() if s not in target)
    target |= {s: left * weight[s] / rest for s in sizes if s not in target}
    taken, longest = Counter(), max(len(WORD.findall(t or "")) for _, t, _ in docs)
    for r in queries.mix_sources(spark, odd_dir).collect():
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= longest for s in sizes)


def test_score_language_model(spark, odd_dir, docs):
    tokens = [(i, [*WORD.findall(lower(t)), None]) for i, t, _ in docs]
    seen = Counter(x for i, w in tokens if fold(i, 10) for x in w)
    total = sum(seen.values())
    found = defaultdict(list)
    for r in queries.score_language_model(spark, odd_dir).collect():
        found[r["doc_id"]].append(r)
    assert sum(map(len, found.values())) == len(docs)
    for i, w in tokens:
        base = sum(log10((seen[x] + 0.1) / (total + 0.1 * (len(seen) + 1))) for x in w)
        assert any(
            (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(i, 10) == 0, len(w), sum(x in seen for x in w), total)
            and r["base_score"] == pytest.approx(base) for r in found[i]
        )


def test_classifiers_on_the_fold_they_have_not_seen(spark, odd_dir):
    lang = {r["doc_id"]: (r["lang"], r["text"]) for r in read_table(spark, odd_dir, "documents").collect()}
    rows = queries.predict_languages(spark, odd_dir).collect()
    assert all(r["held_out"] == (fold(r["doc_id"], 4) == 2) and 0 <= r["score"] <= 1 for r in rows)
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, lang[r["doc_id"]][1] or ""))) for r in rows)
    known = [r for r in rows if r["held_out"] and r["lang_pred"] != "und" and lang[r["doc_id"]][0]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]][0] for r in known) >= 0.9 * len(known)

    quality = {r["doc_id"]: r["quality"] for r in read_table(spark, odd_dir, "labels").collect() if r["quality"] is not None}
    rows = queries.score_quality(spark, odd_dir).collect()
    assert all(r["held_out"] == (fold(r["doc_id"], 4) == 2) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    known = [r for r in rows if r["held_out"] and r["doc_id"] in quality]
    assert sum(r["predicted"] == quality[r["doc_id"]] for r in known) >= 0.85 * len(known)
