import pytest

from lakekit.operators import lineage as ops
from lakekit.plans import lineage, lineage_sql
from oracle import assert_same, data_root, duck

CASES = [
    (lineage.lineage_registration, lineage_sql.LINEAGE_REGISTRATION_SQL),
    (lineage.lineage_impact, lineage_sql.LINEAGE_IMPACT_SQL),
    (lineage.unmasked_column_exposure, lineage_sql.UNMASKED_COLUMN_EXPOSURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)


def test_long_chains_and_circles_take_few_turns(spark, monkeypatch):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(60)]
    circle = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    short_cut = [("c0", "c40"), ("c50", "c2"), (None, "c1"), ("c3", None)]
    links = spark.createDataFrame(chain + circle + short_cut + chain[:5], "_from string, _to string")
    stored = []
    monkeypatch.setattr(ops, "store", lambda df, label, store=ops.store: stored.append(label) or store(df, label))
    got = ops.reach(links, spark.createDataFrame([("c0",), ("r4",), ("nowhere",)], "node string")).collect()
    expected = {("r4", f"r{(4 + i) % 9}"): i for i in range(1, 9)}
    expected |= {("c0", f"c{i}"): i - 39 if i >= 40 else i for i in range(1, 61)}
    assert {(r.origin, r.node): r.depth for r in got} == expected and len(got) == len(expected)
    assert stored.count("lineage_reached") <= 7


def test_leaps_do_not_grow_with_the_pairs_around_hubs(spark, monkeypatch):
    fans = [link for h in range(4) for i in range(30) for link in ((f"h{h}", f"n{h}.{i}"), (f"n{h}.{i}", f"h{h + 1}"))]
    into = [(f"s{i}", "h0") for i in range(30)]
    rows = []
    monkeypatch.setattr(ops, "store", lambda df, label, store=ops.store: rows.append((label, df.count())) or store(df, label))
    got = ops.reach(spark.createDataFrame(fans + into, "_from string, _to string"), spark.createDataFrame([("s0",)], "node string"))
    expected = {f"h{h}": 2 * h + 1 for h in range(5)} | {f"n{h}.{i}": 2 * h + 2 for h in range(4) for i in range(30)}
    assert {r.node: r.depth for r in got.collect()} == expected
    assert max(n for label, n in rows if label == "lineage_leaps") <= len(fans + into)
