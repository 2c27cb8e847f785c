"""The manifest against a plain version that builds every tree level by level."""

from hashlib import sha256

from pyspark.sql import functions as F

from encore.llm import merkle


def tree(digests):
    """Root of some digests, and for each the digests left and right of its path."""
    level, paths, own = list(digests), [[] for _ in digests], list(range(len(digests)))
    while len(level) > 1:
        for i, path in enumerate(paths):
            run = own[i] // 16 * 16
            path.append(("".join(level[run : own[i]]), "".join(level[own[i] + 1 : run + 16])))
            own[i] //= 16
        level = [sha256("".join(level[a : a + 16]).encode()).hexdigest() for a in range(0, len(level), 16)]
    return level[0], paths


def test_manifest_equals_a_plain_version(spark):
    sizes = {None: 3, "": 1, "b": 16, "B": 17, "é": 300, "hot": 4_200}
    rows = [(g, i, sha256(f"{g}{i}".encode()).hexdigest(), i * 2) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "g string, i long, leaf string, item long").repartition(7)
    found = {(r["g"], r["i"]): r for r in merkle.manifest(leaves, "g", "i").collect()}
    assert len(found) == len(rows)

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in rows if r[0] == g]) for g in groups}
    root, upper = tree([trees[g][0] for g in groups])
    for g, i, leaf, item in rows:
        r = found[g, i]
        assert (r["leaf"], r["item"], r["subroot"], r["root"]) == (leaf, item, trees[g][0], root)
        assert [tuple(x) for x in r["path"]] == trees[g][1][i] + upper[groups.index(g)]


def test_only_unchanged_leaves_fold_to_the_root(spark):
    docs = spark.createDataFrame([(1, "a", "One"), (2, "a", None), (3, None, ""), (3, None, "")], "id long, source string, text string")
    leaves = docs.withColumn("leaf", merkle.digest("id", "source", "text")).withColumn("copy", merkle.digest("id", "source", "id"))
    assert leaves.first()["leaf"] == sha256(b"1:11:a3:One").hexdigest()
    found = merkle.manifest(leaves, "source", "id")
    same, changed = (merkle.fold(F.col(c), F.col("path")) == F.col("root") for c in ("leaf", "copy"))
    assert [tuple(r) for r in found.select(same, changed).collect()] == [(True, False)] * 4


def test_one_leaf_and_none(spark):
    one = spark.createDataFrame([("a", 1, "f0")], "g string, i long, leaf string")
    r = merkle.manifest(one, "g", "i").first()
    assert (r["subroot"], r["root"], r["path"]) == ("f0", "f0", [])
    assert merkle.manifest(one.where("false"), "g", "i").count() == 0
