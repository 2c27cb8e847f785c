"""A Katz backoff language model, counted and evaluated with Spark.

A text is its words (ASCII letters in lower case) and one end token. The probability of a token given the one
before is its Good-Turing discounted relative frequency there, if the pair was seen; else the context's backoff
weight times the token's own probability. Backoff weights are exactly what makes every context's probabilities
sum to one. Every pair of words is counted, however rare its words are; unseen words share what discounting leaves.

Pairs are dealt to parts by their context, so a part knows all that follows a context; only contexts so frequent that
they would fill a part are dealt by both words. Pairs travel as sorted, compressed arrays, a few bytes each. The most
frequent words and pairs, bounded in number, go to the workers with the model; all others are looked up in the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import Words, mix, slices
from encore.session import fresh_dir, shuffle_partitions

#: Words and pairs that every worker holds (about 32 and 16 bytes each).
HELD_WORDS, HELD_PAIRS = 1_000_000, 2_000_000
#: Counts above this are not discounted.
RELIABLE = 5
#: Added to every count by the baseline.
ADDED = 0.1

_END = np.uint64(2**63 + 1)
#: Stands for the context where a word is counted or looked up by itself; the largest of all numbers in use.
_ALONE = np.uint64(2**64 - 2)
_TALLY = 1_000_000
_PART_TOKENS = 2_000_000
_PAIRS = "part int, size int, before binary, own binary, n binary, own_n binary"


def _word_keys(hashes: np.ndarray) -> np.ndarray:
    """Odd numbers for words; even ones number the held words."""
    return hashes | np.uint64(1)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, each text's words followed by its end, and where each text begins."""
    first = words.first + np.arange(len(words.first))
    keys = np.full(first[-1], _END, np.uint64)
    keys[np.arange(len(words.start)) + words.text_of()] = _word_keys(words.hashes())
    return keys, first


def _previous(tokens: np.ndarray, first: np.ndarray, end) -> np.ndarray:
    """The token before each one; a text starts after an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = end
    return before


def _tally(keys_of: Callable[[Words], np.ndarray]):
    """Count keys, combined over many texts before they leave the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def combined() -> pa.RecordBatch:
            known, number = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(number, np.concatenate(counts), len(known)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["key", "n"])

        for batch in batches:
            for _, _, words in slices(batch.column(0), fold_case=True):
                some, n = np.unique(keys_of(words), return_counts=True)
                keys.append(some)
                counts.append(n)
                held += len(some)
                if held > _TALLY:
                    yield combined()
                    keys, counts, held = [], [], 0
        if held:
            yield combined()

    return run


def good_turing(n: list[int]) -> np.ndarray:
    """Discounted counts of 0 to `RELIABLE`, from how many keys occur once, twice, ... up to `RELIABLE` + 1 times.

    Where the numbers are too few or uneven for a sensible estimate, half a count is taken off instead.
    """
    r = np.arange(RELIABLE + 1, dtype=float)
    out = np.maximum(r - 0.5, 0)
    if all(n):
        rest = (RELIABLE + 1) * n[RELIABLE] / n[0]
        for k in range(1, RELIABLE + 1):
            share = ((k + 1) * n[k] / (k * n[k - 1]) - rest) / (1 - rest) if rest != 1 else 0
            if 0 < share < 1:
                out[k] = share * k
    return out


def _spread(counts: DataFrame) -> dict[int, int]:
    """How many keys occur how often: as many rows as there are different counts."""
    return {r["n"]: r["keys"] for r in counts.groupBy("n").agg(F.count("*").alias("keys")).collect()}


def _least_held(spread: dict[int, int], most: int) -> int:
    """The count from which on all keys together are no more than ``most``."""
    least, held = 2**62, 0
    for n in sorted(spread, reverse=True):
        held += spread[n]
        if held > most:
            break
        least = n
    return least


def _packed(values: np.ndarray) -> bytes:
    """Compressed, byte by byte of all values: sorted and small numbers take little room."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _combined(before: np.ndarray, own: np.ndarray, n: np.ndarray, own_n: np.ndarray, in_order: bool = True) -> tuple[np.ndarray, ...]:
    """One entry per pair: counts are added, and the word's own count is kept where one entry has it.

    Out of order it is faster, and two entries of a pair may stay apart.
    """
    order = np.lexsort((own, before)) if in_order else np.argsort(_pair_keys(before, own))
    before, own = before[order], own[order]
    new = np.ones(len(own), bool)
    new[1:] = (before[1:] != before[:-1]) | (own[1:] != own[:-1])
    first = np.flatnonzero(new)
    return before[first], own[first], np.add.reduceat(n[order], first), np.maximum.reduceat(own_n[order], first)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs and the places of its entries, in their order."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(part[order[a]]), order[a:b]


def _pair_keys(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    return mix(mix(before) + own)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number in the sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    # in their order, the wanted numbers walk through the known ones once instead of jumping about
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(known, wanted[order]), len(known) - 1)
    return at, known[at] == wanted


def _pair_rows(model: Model, before: np.ndarray, own: np.ndarray, n: np.ndarray, own_n: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = [
        (part, len(at), *(_packed(x[at]) for x in (before, own, n, own_n)))
        for part, at in _by_part(model.part(before, own))
    ]
    if rows:
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "size", "before", "own", "n", "own_n"])


def _pairs_in(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    for r in rows.select(["size", "before", "own", "n", "own_n"]).to_pylist():
        yield tuple(_unpacked(r[c], r["size"], k) for c, k in (("before", np.uint64), ("own", np.uint64), ("n", np.int64), ("own_n", np.int64)))


@dataclass
class Model:
    """Where the tables lie, and what every worker holds: arrays of bounded size."""

    path: str
    parts: int
    train_tokens: int
    #: Distinct words; discounted counts of words and of pairs.
    distinct: int
    lower: np.ndarray
    less: np.ndarray
    #: Probability of all unseen words, and what all probabilities of single words are divided by.
    unseen: float
    norm: float
    word_keys: np.ndarray
    word_n: np.ndarray
    #: Whether a held word is so frequent a context that its pairs are dealt by both words.
    wide: np.ndarray
    #: These contexts' numbers, logarithms of the factor of their discounted counts and of their backoff weights.
    contexts: tuple[np.ndarray, np.ndarray, np.ndarray] = field(default_factory=lambda: (np.empty(0, np.uint64), np.empty(0), np.empty(0)))
    pair_keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    pair_gain: np.ndarray = field(default_factory=lambda: np.empty(0))

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """Small even numbers for held words; the others keep their keys."""
        at, held = _find(self.word_keys, tokens)
        return np.where(held, at.astype(np.uint64) << np.uint64(1), tokens)

    def is_wide(self, before: np.ndarray) -> np.ndarray:
        out = before == _ALONE
        held = np.flatnonzero((before & np.uint64(1) == 0) & ~out)
        out[held] = self.wide[before[held] >> np.uint64(1)]
        return out

    def part(self, before: np.ndarray, own: np.ndarray) -> np.ndarray:
        return (mix(before + np.where(self.is_wide(before), mix(own), np.uint64(0))) % np.uint64(self.parts)).astype(np.int64)

    def likely(self, n: np.ndarray) -> np.ndarray:
        """Probability of single words by their counts; 0 stands for an unseen word."""
        seen = _discounted(self.lower, n) / max(self.train_tokens, 1)
        return np.where(n > 0, seen, self.unseen) / self.norm

    def base(self, n: np.ndarray) -> np.ndarray:
        return np.log10(n + ADDED) - np.log10((self.train_tokens + ADDED * (self.distinct + 1)) or 1.0)

    def own_likely(self, own: np.ndarray, own_n: np.ndarray) -> np.ndarray:
        held = np.flatnonzero(own & np.uint64(1) == 0)
        n = own_n.copy()
        n[held] = self.word_n[own[held] >> np.uint64(1)]
        return self.likely(n)

    def sums(self, before: np.ndarray, own: np.ndarray, n: np.ndarray, own_n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Contexts of sorted pairs: number, count, discounted count, and probability of the words seen there."""
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1])[: len(before)])
        if not len(first):
            return before, *[np.empty(0)] * 3
        return before[first], *(np.add.reduceat(x, first) for x in (n.astype(float), _discounted(self.less, n), self.own_likely(own, own_n)))

    def gains(self, before: np.ndarray, own: np.ndarray, n: np.ndarray, own_n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of one part's pairs: what each adds to the word's own score; contexts and their backoff weights."""
        contexts, *sums = self.sums(before, own, n, own_n)
        scaled, weight = _backoff(*sums)
        at, wide = _find(self.contexts[0], contexts)
        scaled[wide], weight[wide] = self.contexts[1][at[wide]], self.contexts[2][at[wide]]
        own_score = np.log10(self.own_likely(own, own_n))
        return np.log10(_discounted(self.less, n)) + scaled[np.searchsorted(contexts, before)] - own_score, contexts, weight


def _discounted(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(n <= RELIABLE, counts[np.minimum(n, RELIABLE)], n)


def _backoff(total: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the factor of a context's discounted counts and of its backoff weight."""
    left = 1 - lower
    none_left = left < 1e-12
    # where nothing is discounted, one more count makes room for what was not seen; where all was seen, none is needed
    scaled = np.where(none_left, 1 / kept, np.where(kept < total, 1 / total, 1 / (total + 1)))
    return np.log10(scaled), np.log10(np.where(none_left, 1.0, (1 - kept * scaled) / np.where(none_left, 1.0, left)))


def fit(docs: DataFrame, held_words: int = HELD_WORDS, held_pairs: int = HELD_PAIRS) -> Model:
    """Count the whole ``text`` of every row (null: only an end) and store the model under the shared folder.

    ``words`` there has one row per distinct word, ``pairs`` one per part with all its distinct pairs. Without any row
    each text is as likely as unseen words are.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "katz")
    texts = docs.select("text")
    words = texts.mapInArrow(_tally(lambda w: _tokens(w)[0]), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    spread = _spread(words)
    total, distinct = sum(n * keys for n, keys in spread.items()), sum(spread.values())
    times = [spread.get(k, 0) for k in range(1, RELIABLE + 2)]
    lower = good_turing(times)
    all_seen = (total - sum(times[r - 1] * (r - lower[r]) for r in range(1, RELIABLE + 1))) / max(total, 1)
    unseen = max(1 - all_seen, 0.5 / max(total, 1))

    held_from = _least_held(spread, held_words)
    top = words.where(F.col("n") >= held_from).toArrow()
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    parts = max(4 * shuffle_partitions(spark), total // _PART_TOKENS + 1)
    model = Model(path, parts, int(total), distinct, lower, lower, unseen, all_seen + unseen, keys[order], n[order], n[order] > total / parts)
    known = spark.sparkContext.broadcast(model)

    # the count of a word that is not held comes to its pairs by a join; no such word is frequent
    others = words.where(F.col("n") < held_from).withColumnRenamed("n", "own_n")
    rare = texts.mapInArrow(_pairs_of_others(known), "key long, before long").join(others, "key").select("before", "key", "own_n")
    alone = others.select(F.lit(int(_ALONE) - 2**64).alias("before"), "key", "own_n")
    counted = texts.mapInArrow(_count_pairs(known), _PAIRS).union(rare.union(alone).mapInArrow(_pack_counts(known), _PAIRS))
    counted.groupBy("part").applyInArrow(_merge, _PAIRS).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    spread = {r["n"]: r["keys"] for r in pairs.mapInArrow(_times, "n long, keys long").groupBy("n").agg(F.sum("keys").alias("keys")).collect()}
    model.less = good_turing([spread.get(k, 0) for k in range(1, RELIABLE + 2)])
    known = spark.sparkContext.broadcast(model)
    sums = pairs.mapInArrow(_wide_sums(known), "before long, total double, kept double, lower double").groupBy("before")
    wide = sums.agg(*[F.sum(c).alias(c) for c in ("total", "kept", "lower")]).toArrow()  # fewer rows than parts
    before = wide["before"].to_numpy().view(np.uint64)
    order = np.argsort(before)
    model.contexts = (before[order], *(x[order] for x in _backoff(*(wide[c].to_numpy() for c in ("total", "kept", "lower")))))

    known = spark.sparkContext.broadcast(model)
    top = pairs.mapInArrow(_frequent(known, _least_held(spread, held_pairs)), "key long, gain double").toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model.pair_keys, model.pair_gain = keys[order], top["gain"].to_numpy()[order]
    return model


def _text_pairs(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray]:
    tokens, first = _tokens(words)
    own = model.numbers(tokens)
    return _previous(own, first, model.numbers(np.array([_END]))[0]), own


def _count_pairs(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, held = [], 0
        for batch in batches:
            for _, _, words in slices(batch.column(0), fold_case=True):
                before, own = _text_pairs(known.value, words)
                some.append(_combined(before, own, np.ones(len(own), np.int64), np.zeros(len(own), np.int64), in_order=False))
                held += len(some[-1][0])
                if held > _TALLY:
                    yield from _pair_rows(known.value, *_combined(*map(np.concatenate, zip(*some))))
                    some, held = [], 0
        if held:
            yield from _pair_rows(known.value, *_combined(*map(np.concatenate, zip(*some))))

    return run


def _pairs_of_others(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in slices(batch.column(0), fold_case=True):
                before, own = _text_pairs(known.value, words)
                other = own & np.uint64(1) == 1
                yield pa.RecordBatch.from_arrays([pa.array(own[other].view(np.int64)), pa.array(before[other].view(np.int64))], ["key", "before"])

    return run


def _pack_counts(known):
    """Words' own counts as entries that add nothing to a pair's count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                before, own = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
                yield from _pair_rows(known.value, *_combined(before, own, np.zeros(len(own), np.int64), batch.column(2).to_numpy()))

    return run


def _merge(rows: pa.Table) -> pa.Table:
    merged = _combined(*map(np.concatenate, zip(*_pairs_in(rows))))
    return pa.table([[rows["part"][0].as_py()], [len(merged[0])], *([_packed(x)] for x in merged)], schema=rows.schema)


def _seen(pairs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """A part's pairs without its single words, which come last."""
    end = np.searchsorted(pairs[0], _ALONE)
    return tuple(x[:end] for x in pairs)


def _times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs in _pairs_in(batch):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(_seen(pairs)[2], return_counts=True)], ["n", "keys"])


def _wide_sums(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _pairs_in(batch):
                before, *sums = known.value.sums(*_seen(pairs))
                wide = known.value.is_wide(before)
                yield pa.RecordBatch.from_arrays([pa.array(before[wide].view(np.int64)), *(pa.array(x[wide]) for x in sums)], ["before", "total", "kept", "lower"])

    return run


def _frequent(known, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _pairs_in(batch):
                before, own, n, own_n = _seen(pairs)
                top = n >= least
                gain = known.value.gains(before, own, n, own_n)[0]
                yield pa.RecordBatch.from_arrays([pa.array(_pair_keys(before, own)[top].view(np.int64)), pa.array(gain[top])], ["key", "gain"])

    return run


_WANTED = "part int, slice long, size int, ids array<long>, before binary, own binary, n binary, own_n binary, text binary"
_FOUND = "slice long, size int, ids array<long>, text binary, tokens binary, known binary, base binary, score binary"
_FOUND_TYPES = pa.schema([
    ("slice", pa.int64()), ("size", pa.int32()), ("ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("text", "tokens", "known", "base", "score")),
])


def _scorer(known):
    """Per run of texts: what the held words and pairs add, and by part what has to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = known.value
        word_score, word_base = np.log10(m.likely(m.word_n)), m.base(m.word_n)
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi, words in slices(batch.column(1), fold_case=True):
                before, own = _text_pairs(m, words)
                text = np.repeat(np.arange(hi - lo, dtype=np.int32), np.diff(words.first) + 1)
                held = own & np.uint64(1) == 0
                at = own[held] >> np.uint64(1)
                place, seen = _find(m.pair_keys, _pair_keys(before, own))
                total = lambda which, x: np.bincount(text[which], x, hi - lo)
                score = total(held, word_score[at]) + total(seen, m.pair_gain[place[seen]])
                # the texts' own words are part of the number, so that a task that is run again cannot mix up texts
                run_id = int(mix(np.array([task << 32 | number], np.uint64) + np.bitwise_xor.reduce(mix(own + text.astype(np.uint64))))[0].view(np.int64))
                number += 1
                known_words = np.bincount(text[held], minlength=hi - lo).astype(float)
                sums = (np.bincount(text, minlength=hi - lo).astype(float), known_words, total(held, word_base[at]), score)
                rows = [(run_id % m.parts, run_id, hi - lo, batch.column(0)[lo:hi].to_pylist(), *map(_packed, sums), None)]
                before = np.concatenate([before[~seen], np.full((~held).sum(), _ALONE)])
                own, text = np.concatenate([own[~seen], own[~held]]), np.concatenate([text[~seen], text[~held]])
                order = np.lexsort((own, before))
                before, own, text = before[order], own[order], text[order]
                for part, at in _by_part(m.part(before, own)):
                    rows.append((part, run_id, len(at), None, _packed(before[at]), _packed(own[at]), None, None, _packed(text[at])))
                kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 5]
                names = ["part", "slice", "size", "ids", "before", "own", "n", "own_n", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def _look_up(known):
    """What one part's pairs and single words add to the texts that ask for them."""

    def run(rows: pa.Table) -> pa.Table:
        m: Model = known.value
        asked = rows.filter(pc.is_valid(rows["slice"])).to_pylist()
        stored = list(_pairs_in(rows.filter(pc.is_null(rows["slice"]))))
        pairs = stored[0] if stored else tuple(np.empty(0, k) for k in (np.uint64, np.uint64, np.int64, np.int64))
        seen = _seen(pairs)
        gain, contexts, weight = m.gains(*seen)
        keys = _pair_keys(*seen[:2])
        order = np.argsort(keys)
        keys, gain = keys[order], gain[order]
        words, word_n = pairs[1][len(keys) :], pairs[3][len(keys) :]
        out = []
        for r in asked:
            if r["ids"] is not None:
                out.append((r["slice"], r["size"], r["ids"], None, r["before"], r["own"], r["n"], r["own_n"]))
                continue
            before, own = _unpacked(r["before"], r["size"], np.uint64), _unpacked(r["own"], r["size"], np.uint64)
            known_words, base, score = np.zeros((3, len(own)))
            alone = np.searchsorted(before, _ALONE)
            at, there = _find(words, own[alone:])
            n = np.where(there, word_n[at] if len(words) else 0, 0)
            known_words[alone:], base[alone:], score[alone:] = there, m.base(n), np.log10(m.likely(n))
            at, there = _find(contexts, before[:alone])
            score[:alone][there] = weight[at[there]]
            # a frequent context may have none of its pairs in this part
            at, there = _find(m.contexts[0], before[:alone])
            score[:alone][there] = m.contexts[2][at[there]]
            at, there = _find(keys, _pair_keys(before[:alone], own[:alone]))
            score[:alone][there] = gain[at[there]]
            texts, text = np.unique(_unpacked(r["text"], r["size"], np.int32), return_inverse=True)
            sums = (np.bincount(text, x, len(texts)) for x in (known_words, base, score))
            out.append((r["slice"], len(texts), None, _packed(texts), None, *map(_packed, sums)))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _FOUND_TYPES)], schema=_FOUND_TYPES) if out else _FOUND_TYPES.empty_table()

    return run


def _finish(rows: pa.Table) -> pa.Table:
    """Add up what all parts found for one run of texts."""
    rows = rows.to_pylist()
    [own] = [r for r in rows if r["ids"] is not None]
    tokens, *sums = (_unpacked(own[c], own["size"], np.float64).copy() for c in ("tokens", "known", "base", "score"))
    for r in rows:
        if r["ids"] is None:
            texts = _unpacked(r["text"], r["size"], np.int32)
            for x, c in zip(sums, ("known", "base", "score")):
                x[texts] += _unpacked(r[c], r["size"], np.float64)
    columns = [pa.array(own["ids"], pa.int64()), pa.array(tokens.astype(np.int64)), pa.array(np.rint(sums[0]).astype(np.int64)), *map(pa.array, sums[1:])]
    return pa.table(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row: logarithms to base 10 of whole texts.

    ``n_known`` counts tokens seen in training; ``base_score`` is the text's score by single tokens with a constant
    added to every count. A null text is an end token alone. Repeated rows come out repeated, null ids stay null.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(model)
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scorer(known), _WANTED)
    stored = spark.read.schema(_PAIRS).parquet(f"{model.path}/pairs")
    found = wanted.unionByName(stored, allowMissingColumns=True).groupBy("part").applyInArrow(_look_up(known), _FOUND)
    return found.groupBy("slice").applyInArrow(_finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
