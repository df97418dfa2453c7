"""Operators behind the analyses on small made-up rows with known answers."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np

from fixtures import typed_row
from voltcensus.operators import dependencies, nearby
from voltcensus.operators.dependencies import column_dependencies
from voltcensus.operators.name_variants import name_variants
from voltcensus.operators.nearby import rows_within
from voltcensus.operators.percentiles import percentiles
from voltcensus.plans.distinct_vehicles import distinct_by_period, store_summaries
from voltcensus.plans.linkage import find_vehicles
from voltcensus.schema import TABLE_SCHEMA
from voltcensus.session import shared_root
from voltcensus.sources.fs import FileSystem

from fixtures import SAMPLE_TYPED


def _metres(a, b):
    (lon, lat), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_rows_near_the_date_line_the_poles_and_each_other(spark):
    rng = random.Random(1)
    centres = [(179.9995, 10.0), (-179.9995, 10.0), (0.0, 89.9999), (123.0, 89.9998), (-122.3, 47.6), (0.0, 0.0)]
    points = [(round(x + rng.uniform(-0.01, 0.01), 5), round(min(y + rng.uniform(-0.005, 0.005), 90.0), 5)) for x, y in centres * 25]
    points = [(x if abs(x) <= 180 else math.copysign(180, x), y) for x, y in points]
    texts = [f"POINT ({x:.5f} {y:.5f})" for x, y in points]
    odd = ["POINT EMPTY", None, "", "POINT (200 10)", "POINT (10 91)", "POINT (1 2 3)", "POINT (a b)", "POINT (1 2)\n", "POINT (0 0)", "POINT (0.0 0)"]
    got = dict(rows_within(spark.createDataFrame([(t,) for t in texts + odd], "place string"), "place", 500.0, "n").collect())
    points += [(0.0, 0.0), (0.0, 0.0)]
    texts += ["POINT (0 0)", "POINT (0.0 0)"]
    assert got == {text: sum(_metres(p, other) <= 500 for other in points) for text, p in zip(texts, points)}


def test_a_crowded_place_is_counted_without_comparing_all_pairs(monkeypatch):
    compared = []
    ranges = nearby._ranges
    monkeypatch.setattr(nearby, "_ranges", lambda *args: (compared.append(len(found[0])) or found for found in ranges(*args)))
    rng = np.random.default_rng(4)
    points, weights = rng.uniform(-900, 900, (20_000, 3)) * [0, 1, 1] + [nearby.EARTH_RADIUS, 0, 0], rng.integers(1, 4, 20_000)
    got = nearby.weight_within(points, weights, points[:500], 500.0)
    near = ((points[:500, None] - points) ** 2).sum(axis=2) <= 500.0**2
    assert (got == (near * weights).sum(axis=1)).all()
    assert sum(compared) < near.sum() / 4


def test_names_one_character_apart(spark):
    def apart(a, b):
        if a == b:
            return 0
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b))
        short, long = sorted((a, b), key=len)
        return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else 2

    rng = random.Random(2)
    names = ["", "a", "Norby", "NORBY ", " nor  by", "nor by", "Søndervik", "Sondervik", "🙂x", "x"]
    names += ["".join(rng.choice("abA ") for _ in range(rng.randint(1, 5))) for _ in range(150)]
    rows = [(name, rng.choice(["1", "2", "3", None])) for name in names * 2] + [(None, "1")]
    plain = {name: " ".join(part for part in name.lower().split(" ") if part) for name in names}
    codes = {name: {code for other, code in rows if other == name and code} for name in names}
    count = {name: sum(other == name for other, _ in rows) for name in names}
    got = {tuple(r) for r in name_variants(spark.createDataFrame(rows, "town string, code string"), ["town"], "code").collect()}
    assert got == {
        ("town", a, b, count[a], count[b], len(codes[a] & codes[b])) for a in count for b in count if a < b and apart(plain[a], plain[b]) <= 1
    }


def test_percentiles_equal_sorting(spark):
    rng = random.Random(3)
    rows = [(group, rng.choice([rng.randint(-(2**31), 2**31 - 1), rng.randint(0, 50), 7])) for group in ["a", "b", None] for _ in range(300)]
    rows += [("one", 5), ("none", None)]
    got = {r.g: tuple(r)[1:] for r in percentiles(spark.createDataFrame(rows, "g string, v int"), "g", "v", (1, 50, 99, 100), "n").collect()}
    for group in {g for g, v in rows if v is not None}:
        values = sorted(v for g, v in rows if g == group and v is not None)
        assert got.pop(group) == (len(values), *(values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 99, 100)))
    assert not got


def test_planted_rules_and_their_exceptions(spark):
    rows = [(code, f"city {code % 7}", None if code % 2 else "x") for code in range(40) for _ in range(10)]
    rows += [(3, "elsewhere", None), (3, None, None), (None, "city 1", "x")]
    found = column_dependencies(spark.createDataFrame(rows, "code int, city string, flag string"), ["code", "city", "flag"])
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in found.collect()}
    assert len(got) == 6
    assert got["code", "city"] == (402, 40, 2) and got["code", "flag"] == (402, 40, 0)
    assert got["flag", "code"] == (201, 1, 191)
    nothing = column_dependencies(spark.createDataFrame([], "code int, city string"), ["code", "city"])
    assert sorted(tuple(r) for r in nothing.collect()) == [("city", "code", 0, 0, 0), ("code", "city", 0, 0, 0)]


def test_rules_between_rare_and_common_values_store_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "COMMON_VALUES", 20)  # common: more than 20 of these 400 rows
    rng, columns = random.Random(5), ["id", "place", "make", "kind"]
    pick = lambda n: rng.choice([None, 0, 1, rng.randrange(n)])
    rows = [(i if i % 9 else None, rng.randrange(150), pick(60), pick(3)) for i in range(380)]
    rows += rng.choices(rows, k=20)
    root = shared_root(spark)
    before = FileSystem(spark, root).list_names(root)
    found = column_dependencies(spark.createDataFrame(rows, "id int, place int, make int, kind int"), columns)
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in found.collect()}
    assert FileSystem(spark, root).list_names(root) == before
    for (i, one), (j, other) in itertools.permutations(enumerate(columns), 2):
        most = {}
        for (value, _), n in Counter((r[i], r[j]) for r in rows if r[i] is not None).items():
            most[value] = max(n, most.get(value, 0))
        held = sum(r[i] is not None for r in rows)
        assert got.pop((one, other)) == (held, len(most), held - sum(most.values())), (one, other)
    assert not got


def test_periods_from_stored_summaries(spark, tmp_path):
    path = str(tmp_path / "summaries")
    rows = [("m1", i) for i in range(3000)] + [("m2", i) for i in range(2000, 4000)] * 2 + [("m3", None)]
    store_summaries(spark.createDataFrame(rows, "month string, id long"), "month", "id", path)
    before = {tuple(r)[:2]: r.n for r in distinct_by_period(spark, path, "n").collect()}
    for period, exact in {("m1", "m1"): 3000, ("m1", "m2"): 4000, ("m2", "m3"): 2000, ("m3", "m3"): 0}.items():
        assert abs(before[period] - exact) <= 0.05 * exact
    store_summaries(spark.createDataFrame([("m4", 1)], "month string, id long"), "month", "id", path)
    after = {tuple(r)[:2]: r.n for r in distinct_by_period(spark, path, "n").collect()}
    assert len(before) == 6 and len(after) == 10 and before.items() <= after.items()


def test_records_find_their_vehicle_after_a_move(spark):
    known = [dict(zip(TABLE_SCHEMA.names, row)) for row in SAMPLE_TYPED]
    for n, row in enumerate(known):
        row["DOL_Vehicle_ID"] = n
    twins = [known[0] | {"VIN": "TWIN", "DOL_Vehicle_ID": n} for n in (10, 11)]
    asked = [known[0], known[1] | {"City": "Elsewhere", "Electric_Utility": None}, known[2] | {"VIN": "NEW"}, twins[0], known[3], known[3]]
    asked += [dict.fromkeys(TABLE_SCHEMA.names) | {"VIN": "VAN0000001"}, dict.fromkeys(TABLE_SCHEMA.names)]
    table = lambda rows: spark.createDataFrame([tuple(r[c] for c in TABLE_SCHEMA.names) for r in rows], TABLE_SCHEMA)
    got = find_vehicles(table(asked), table([*known, *twins, dict.fromkeys(TABLE_SCHEMA.names) | {"DOL_Vehicle_ID": 99}]))
    assert got.columns == TABLE_SCHEMA.names
    assert sorted((r.DOL_Vehicle_ID for r in got.collect()), key=str) == [0, 1, 3, 3, None, None, None, None]


def test_vehicle_keys_are_shuffled_as_numbers_and_never_mixed(spark):
    from voltcensus.plans.linkage import KEYS, _key

    empty = spark.createDataFrame([typed_row(VIN="CAR0000001")], TABLE_SCHEMA)
    keys = empty.select(*[_key(n).alias(str(n)) for n in range(len(KEYS))])
    assert {kind for _, kind in keys.dtypes} == {"bigint"}
    assert len(set(keys.first())) == len(KEYS)  # keys of equal texts but other fields differ
