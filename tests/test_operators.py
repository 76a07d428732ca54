"""Hand-written cases for the core operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.decode import decode_epoch_micros, decode_flag
from quayside.functions.fingerprint import row_fingerprint
from quayside.functions.measures import line_tax_measures
from quayside.operators.keys import assign_sequence
from quayside.operators.latest import latest_per_key
from quayside.operators.quality import Check, foreign_key_orphans, gate_passes, run_checks
from quayside.operators.scd import DimensionSpec, as_of, scd_merge

SPEC = DimensionSpec(name="dim_test", key_col="key", natural_key="id",
                     columns=("code", "name", "tier"), type0=("code",), type1=("name",),
                     type2=("tier",))


def _dim_rows(df):
    return sorted((r["key"], r["id"], r["code"], r["name"], r["tier"], r["start_date"],
                   r["end_date"], r["is_current"]) for r in df.collect())


def test_scd_merge_cases_and_replay(spark):
    d0, d1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    first = spark.createDataFrame([(i, "x", "A", "gold") for i in range(1, 7)],
                                  "id long, code string, name string, tier string")
    state0 = scd_merge(None, first, SPEC, "2025-01-01")
    second = spark.createDataFrame(
        [(1, "x", "A", "gold"), (2, "x", "B", "gold"), (3, "x", "A", None),
         (4, "y", "B", "silver"), (5, "y", "A", "gold"), (7, "z", "C", "gold")],
        "id long, code string, name string, tier string")
    state1 = scd_merge(state0, second, SPEC, "2025-02-01")
    want = sorted([
        (1, 1, "x", "A", "gold", d0, None, True),
        (2, 2, "x", "B", "gold", d0, None, True),
        (-1, 3, "x", "A", "gold", d0, d1, False),
        (3, 3, "x", "A", None, d1, None, True),
        (-2, 4, "x", "A", "gold", d0, d1, False),
        (4, 4, "x", "B", "silver", d1, None, True),
        (5, 5, "x", "A", "gold", d0, None, True),
        (6, 6, "x", "A", "gold", d0, None, True),
        (7, 7, "z", "C", "gold", d1, None, True),
    ])
    assert _dim_rows(state1) == want
    # Loading the same source again changes nothing.
    state2 = scd_merge(state1, second, SPEC, "2025-03-01")
    assert _dim_rows(state2) == want
    # A later type-2 change numbers below the lowest key so far.
    third = spark.createDataFrame([(2, "x", "B", "bronze")],
                                  "id long, code string, name string, tier string")
    state3 = _dim_rows(scd_merge(state1, third, SPEC, "2025-04-01"))
    assert (-3, 2, "x", "B", "gold", d0, dt.datetime(2025, 4, 1), False) in state3
    valid = as_of(state1, F.lit("2025-01-15").cast("timestamp")).select("key").collect()
    assert sorted(r["key"] for r in valid) == [-2, -1, 1, 2, 5, 6]


def test_tax_measures_round_half_up(spark):
    df = spark.createDataFrame(
        [(Decimal("13.00"), Decimal("15.000"), 10), (Decimal("0.66"), Decimal("10.000"), 1),
         (Decimal("0.70"), Decimal("15.000"), 1), (Decimal("1899.00"), Decimal("15.000"), 399),
         (None, Decimal("15.000"), 3)],
        "p decimal(18,2), r decimal(18,3), q int")
    got = [tuple(r) for r in df.select(*line_tax_measures("p", "q", "r")).collect()]
    assert got == [
        (Decimal("130.00"), Decimal("19.50"), Decimal("149.50")),
        (Decimal("0.66"), Decimal("0.07"), Decimal("0.73")),
        (Decimal("0.70"), Decimal("0.11"), Decimal("0.81")),
        (Decimal("757701.00"), Decimal("113655.15"), Decimal("871356.15")),
        (None, None, None),
    ]


def test_decoding(spark):
    ts = spark.createDataFrame([(None,), (0,), (253402300800000000,), (253402300800000001,)],
                               "v long").select(decode_epoch_micros("v").alias("t")).collect()
    assert [r["t"] for r in ts] == [None, dt.datetime(1970, 1, 1),
                                    dt.datetime(9999, 12, 31, 23, 59, 59, 999999),
                                    dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    flags = spark.createDataFrame([(Decimal(1),), (Decimal(0),), (Decimal(2),), (None,)],
                                  "f decimal(1,0)").select(decode_flag("f").alias("b")).collect()
    assert [r["b"] for r in flags] == [True, False, False, False]


def test_check_metrics(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v int")
    report = run_checks(df, [
        Check("size", assertion="value = 4"), Check("complete", "v"), Check("unique", "v"),
        Check("min", "v", "value = 1"), Check("max", "v", "value = 2"),
        Check("sum", "v", "value = 5", level="warning")])
    rows = {r["check"]: (r["metric"], r["passed"]) for r in report.collect()}
    assert rows == {"size_size": (4.0, True), "v_complete": (0.75, False),
                    "v_unique": (1 / 3, False), "v_min": (1.0, True), "v_max": (2.0, True),
                    "v_sum": (5.0, True)}
    assert not gate_passes(report)
    names = spark.createDataFrame([("Ann Lee",), ("O'Neil",), ("Zoë",), ("",), (None,)], "n string")
    r = run_checks(names, [Check("name", "n", level="warning")]).first()
    assert (r["metric"], r["passed"]) == (0.2, False)
    empty = spark.createDataFrame([], "v int")
    rows = {r["check"]: (r["metric"], r["passed"]) for r in run_checks(
        empty, [Check("complete", "v"), Check("unique", "v"), Check("max", "v", "value < 3")]).collect()}
    assert rows == {"v_complete": (None, True), "v_unique": (None, True), "v_max": (None, False)}


def test_fingerprint_is_unambiguous(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("a", None)],
                               "x string, y string")
    fp = [r["f"] for r in df.select(row_fingerprint("x", "y").alias("f")).collect()]
    assert len(set(fp[:4])) == 4 and fp[0] == fp[4]
    assert all(len(f) == 32 for f in fp)


def test_assign_sequence_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    keyed = assign_sequence(df, ["k"], "seq", first=5, step=1, partitions=6)
    rows = sorted((r["k"], r["seq"]) for r in keyed.collect())
    assert rows == [(k, 5 + k) for k in range(1000)]


def test_latest_per_key_prefers_greatest_order(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, None, "c"),
                                (2, 5, "d")], "k int, v int, s string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect())
    assert got == [(1, 20, "b"), (2, 5, "d")]


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1,), (9,), (None,), (9,)], "p long")
    parent = spark.createDataFrame([(1,)], "id long")
    got = [tuple(r) for r in foreign_key_orphans(child, "p", parent, "id", "fk").collect()]
    assert got == [("fk", 9, 2)]


def test_stab_matches_brute_force(spark):
    import random

    from quayside.operators.intervals import stab

    rnd = random.Random(7)
    ivs = []
    for _ in range(300):
        lo = rnd.randrange(0, 200)
        hi = lo + rnd.randrange(-3, 60)
        ivs.append((lo, hi, rnd.choice([None, rnd.randrange(-50, 50)])))
    points = [(p,) for p in range(0, 256)]
    idf = spark.createDataFrame(ivs, "lo long, hi long, v long")
    pdf = spark.createDataFrame(points, "p long")
    got = {r["p"]: (r["n"], r["s"], r["mx"], r["mn"]) for r in stab(
        idf, "lo", "hi", pdf, "p", [("n", "count", "v"), ("s", "sum", "v"), ("mx", "max", "v"),
                                    ("mn", "min", "v")], levels=8).collect()}
    for (p,) in points:
        vals = [v for lo, hi, v in ivs if lo <= p <= hi and v is not None]
        want = (len(vals), sum(vals), max(vals) if vals else None, min(vals) if vals else None)
        assert got[p] == want, p


def _walk_brute(links, ends):
    out = {}
    for start in links:
        seen, cur, hops = [start], start, 0
        while True:
            if cur in ends:
                out[start] = (cur, hops, "ok")
                break
            nxt = links[cur]
            if nxt is None or nxt not in links:
                out[start] = (cur, hops, "broken")
                break
            hops += 1
            if nxt in seen:
                out[start] = (None, hops, "cycle")
                break
            seen.append(nxt)
            cur = nxt
    return out


def test_walk_links_matches_brute_force(spark):
    from quayside.operators.hierarchy import walk_links

    # Chains, a missing target, a NULL link, a 3-cycle with a tail and a 2-cycle.
    links = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 99, 7: 6, 8: None, 9: 10, 10: 11, 11: 9, 12: 9,
             13: 12, 14: 15, 15: 14, 16: 5}
    ends = {k for k, v in links.items() if v == k}
    df = spark.createDataFrame(list(links.items()), "id long, nxt long")
    got = {r["id"]: (r["final"], r["hops"], r["status"])
           for r in walk_links(df, "id", "nxt", F.col("id") == F.col("nxt")).collect()}
    assert got == _walk_brute(links, ends)


def test_dimension_id_sources_match_full_sources(spark):
    from sqlcheck import data_dir

    from quayside.plans import dimensions as d
    from quayside.plans.states import Landing

    t = Landing(spark, data_dir("odd"))
    pairs = [(d.customer_source, d.customer_ids, "customer_id"),
             (d.employee_source, d.employee_ids, "employee_id"),
             (d.stock_item_source, d.stock_item_ids, "stock_item_id"),
             (d.city_source, d.city_ids, "city_id"),
             (d.supplier_source, d.supplier_ids, "supplier_id")]
    for full, ids, col in pairs:
        for as_of in (d.LOAD_A, None):
            a = sorted(r[0] for r in full(t, as_of).select(col).collect())
            b = sorted(r[0] for r in ids(t, as_of).collect())
            assert a == b, col


def test_measures_take_prices_of_full_width(spark):
    from decimal import Decimal

    from quayside.functions.measures import line_tax_measures

    rows = [(Decimal("10000000000000.00"), 3, Decimal("15.000")), (Decimal("0.10"), 1, Decimal("5.000")),
            (Decimal("1.00"), 1, Decimal("99999999.000"))]
    frame = spark.createDataFrame(rows, "p decimal(18,2), q int, r decimal(18,3)")
    found = [tuple(r) for r in frame.select(*line_tax_measures("p", "q", "r")).collect()]
    assert found == [
        (Decimal("30000000000000.00"), Decimal("4500000000000.00"), Decimal("34500000000000.00")),
        (Decimal("0.10"), Decimal("0.01"), Decimal("0.11")), (Decimal("1.00"), None, None)]


def test_name_check_rejects_a_final_line_terminator(spark):
    from quayside.functions.patterns import NAME_PATTERN

    frame = spark.createDataFrame([("Bob Ray",), ("Bob\x85",), ("Bob1",)], "name string")
    assert [r[0] for r in frame.select(frame.name.rlike(NAME_PATTERN)).collect()] == [
        True, False, False]


def test_staging_replaces_partitions_of_an_earlier_attempt(spark, tmp_path):
    from quayside.sources.tables import stage

    stage(spark.createDataFrame([(1, 1), (2, 2)], "id long, part int"), str(tmp_path / "s"), ["part"])
    again = stage(spark.createDataFrame([(3, 2)], "id long, part int"), str(tmp_path / "s"), ["part"])
    assert [tuple(r) for r in again.collect()] == [(3, 2)]
