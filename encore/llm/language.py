"""Language of a text by compression: the language whose dictionary makes the text smallest.

Each known language gets a raw-content Zstandard dictionary: passages of labelled documents in that language. A
whole text, reduced to its letters in lower case, is compressed once with every dictionary, and the smallest
result names the language. When the second smallest is nearly as small the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stored

#: Labelled documents per language that dictionaries are made from, and characters taken from each.
SAMPLE_DOCS, SAMPLE_CHARS = 300, 1_200
#: Bytes that are compressed at once: a dictionary helps the first of them, so long texts start afresh with each piece.
PIECE = 1 << 16
#: Relative saving over the runner-up below which a prediction is rejected.
MIN_MARGIN = 0.01

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The text's letters in lower case, one space for all that stands between them."""
    return _NO_LETTERS.sub(" ", (text or "").lower()).strip().encode()


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionaries by language from ``text`` and ``lang``; rows where either is null teach nothing.

    The sample is the same for the same rows: different texts come in the order of their hashes, and each gives a passage
    from a place that its hash picks. Its size is bounded by ``sample_docs`` x ``sample_chars`` per language.
    """
    texts = labelled.where("length(text) > 0 and lang is not null").select("lang", F.xxhash64("text").alias("place"), "text")
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = texts.select("lang", "place").distinct().withColumn("n", first).where(F.col("n") <= sample_docs)
    chosen = F.broadcast(stored(chosen, "passages"))  # a bounded number per language
    start = F.pmod(F.shiftright("place", 8), F.greatest(F.length("text") - sample_chars + 1, F.lit(1))).cast("int") + 1
    rows = texts.join(chosen, ["lang", "place"]).select("lang", "n", F.substring("text", start, F.lit(sample_chars)).alias("passage"))
    rows = rows.dropDuplicates(["lang", "n"]).collect()
    passages: dict[str, list[bytes]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], -r["n"])):
        passages.setdefault(r["lang"], []).append(letters(r["passage"]))
    return {lang: b" ".join(p) for lang, p in passages.items()}


class Classifier:
    """Compressors with one language's dictionary each."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        self.compressors = []
        for lang in self.langs:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            params = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_DFAST, window_log=20, hash_log=16, chain_log=16, search_log=1, min_match=4,
                write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            content.precompute_compress(compression_params=params)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=params))

    def classify(self, text: str | None) -> tuple[str | None, float]:
        """Language (null without letters or without a known language) and relative saving over the runner-up."""
        data = letters(text)
        if not self.langs or not any(map(str.isalpha, data.decode())):
            return None, 0.0
        pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for c, lang in zip(self.compressors, self.langs))
        return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with ``lang_best``, ``lang_margin`` (0 to 1) and ``lang_accepted`` (null, and false, where the margin is narrow).

    A text that is null, empty or without letters has no best language and margin 0. Whole texts are compressed.
    Rows, repeated ones too, and other columns stay; earlier columns of these names are replaced.
    """
    docs = docs.drop("lang_best", "lang_margin", "lang_accepted")
    at = docs.columns.index("text")
    known = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(known.value)
        for batch in batches:
            found = [classifier.classify(t.as_py()) for t in batch.column(at)]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            new.append(pa.array([f[0] is not None and f[1] >= min_margin for f in found], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_best", "lang_margin", "lang_accepted"])

    schema = docs.withColumns({"lang_best": F.lit(None).cast("string"), "lang_margin": F.lit(0.0), "lang_accepted": F.lit(True)}).schema
    return docs.mapInArrow(run, schema)
