from encore.llm.components import connected


def test_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 30)] + [(3, 20), (20, 3)]
    rows = connected(spark.createDataFrame(chain + star + [(50, 50), (60, 61), (60, 61)], "a long, b long")).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(rows) == len(found)
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, *range(7, 30)]} | {60: 60, 61: 60}


def test_no_edges(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
