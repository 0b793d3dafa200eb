"""Reports on changes between exports and on trends, against brute-force versions. All rows are made up for the tests."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from plumbline import jobs
from plumbline.operators.graph import cyclic_groups
from plumbline.plans import trends
from tests.builders import CAT_LINKS, CAT_WALLS, SourceBuilder, text

DAYS = [datetime(2026, 1, 5, 12) + timedelta(weeks=k) for k in range(6)]


def re_exported():
    """Two exports of one model with the same five elements, and a model that was exported once."""
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР", DAYS[0])
    b.file(12, 1, "Дом_АР", DAYS[1])
    b.file(13, 1, "Дом_КР", DAYS[1])
    for file in (11, 12, 13):
        b.rows["parameter_defs"] += [(100 + file, file, "Марка", 0, "0"), (200 + file, file, "Этаж", 0, "0")]
        b._next_element = 0
        for k in range(5):
            b.typed(file, 5 + file, "Дверь", type_name="Д", instance_values=[
                lambda e, file=file, k=k: text(file, e, 100 + file, f"М{k}"), lambda e, file=file: text(file, e, 200 + file, "1")])
    return b


def test_unchanged_re_export_has_no_differences(spark):
    b = re_exported()
    b.rows["instance_values"] += b.rows["instance_values"][:3]
    b.rows["element_instances"] += b.rows["element_instances"][-2:]
    assert jobs.model_content_diff(spark, b.sources(spark)).collect() == []


def test_differences_between_exports(spark):
    b = re_exported()
    rows = {name: list(table) for name, table in b.rows.items()}
    value = lambda e, name_id: next(i for i, r in enumerate(rows["instance_values"]) if r[:3] == (e, name_id, 12))
    rows["instance_values"][value(1, 112)] = text(12, 1, 112, "другая")
    rows["instance_values"][value(2, 212)] = text(12, 2, 212, None)
    rows["instance_values"].append(text(12, 2, 999, "без имени"))
    at = lambda e: next(i for i, r in enumerate(rows["element_instances"]) if r[:2] == (12, e))
    rows["element_instances"][at(3)] = (12, 3, 17, None, None)
    rows["element_instances"][at(4)] = (12, 40, 17, CAT_WALLS, None)
    b.rows = rows
    found = {r["element_id"]: tuple(r)[:3] + tuple(r)[4:] for r in jobs.model_content_diff(spark, b.sources(spark)).collect()}
    assert found == {1: (1, 12, 11, "changed", CAT_WALLS, ["Марка"]), 2: (1, 12, 11, "changed", CAT_WALLS, ["Этаж"]),
                     3: (1, 12, 11, "changed", None, []), 4: (1, 12, 11, "removed", CAT_WALLS, None), 40: (1, 12, 11, "added", CAT_WALLS, None)}


def plain_groups(edges):
    """{node: smallest node of its group} of the nodes that reach themselves."""
    reach = {a: {b for x, b in edges if x == a} for a, _ in edges}
    for k, i in itertools.product(list(reach), list(reach)):
        if k in reach[i]:
            reach[i] |= reach[k]
    return {a: min(b for b in reach[a] if a in reach.get(b, ())) for a in reach if a in reach[a]}


@pytest.mark.parametrize("seed", range(4))
def test_cyclic_groups_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(25), rnd.randrange(25)) for _ in range(12 + 9 * seed)]
    found = cyclic_groups(spark.createDataFrame(edges + edges[:3], "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in found} == plain_groups(edges) and len(found) == len(plain_groups(edges))


def test_links_that_close_circles(spark):
    b = SourceBuilder()
    b.project(1, "Дом")
    names = {11: "Дом_АР", 12: "Дом_КР", 13: "Дом_ОВ", 14: "Дом_ВК"}
    for file, name in names.items():
        b.file(file, 1, name)
    for k, (file, linked) in enumerate([(11, 12), (12, 13), (13, 12), (13, 14), (14, 14), (12, 13)]):
        b.typed(file, 100 + k, "Связанная модель Revit", category_id=CAT_LINKS, type_name=f"{names[linked]}.rvt")
    found = sorted(tuple(r) for r in jobs.link_cycles(spark, b.sources(spark)).collect())
    assert found == [(1, 12, 12, 13, 2), (1, 12, 13, 12, 2), (1, 14, 14, 14, 1)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_missing_expected_parameters_add_up_to_the_fill_rates(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rates = {(r["project_id"], r["category_name"], r["parameter_name"]): r for r in jobs.parameter_fill_rates(spark, folder).collect()}
    rows = jobs.expected_parameters(spark, folder).collect()
    counts = {}
    for r in rows:
        key = (r["project_id"], r["category_name"], r["parameter_name"])
        counts[key] = counts.get(key, 0) + 1
        assert r["fill_rate"] == rates[key]["fill_rate"] >= 0.9
    assert counts == {k: r["elements"] - r["filled"] for k, r in rates.items() if r["fill_rate"] >= 0.9 and r["filled"] < r["elements"]}
    assert len({(r["file_id"], r["element_id"], r["parameter_name"]) for r in rows}) == len(rows)


def test_elements_of_a_category_without_name_are_compared(spark):
    b = SourceBuilder()
    b.rows["categories"].append((-5, "OST_New", None, "Model", "Модель", None, 1))
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР")
    b.rows["parameter_defs"].append((100, 11, "Марка", 0, "0"))
    elements = [b.typed(11, 1, "Дверь", category_id=-5, instance_values=[lambda e: text(11, e, 100, "М")] * (k > 0)) for k in range(10)]
    assert [tuple(r) for r in jobs.parameter_fill_rates(spark, b.sources(spark)).collect()] == [(1, None, "Марка", 10, 9, 0.9)]
    assert [tuple(r) for r in jobs.expected_parameters(spark, b.sources(spark)).collect()] == [(1, 11, elements[0], None, "Марка", 0.9)]


def plain_starts(x, least):
    """The cheapest way to cut a series, found by trying all."""
    n = len(x)
    noise = sum((a - b) ** 2 for a, b in zip(x, x[1:])) / max(1, n - 1) / 2
    best = None
    for cuts in (c for k in range(n) for c in itertools.combinations(range(1, n), k)):
        parts = [x[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        if len(parts) > 1 and min(map(len, parts)) < least:
            continue
        cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * noise * math.log(n) * len(parts)
        if best is None or cost < best[0] * (1 - 1e-9) - 1e-12:
            best = (cost, [0, *cuts])
    return best[1]


def test_levels_equal_brute_force():
    rnd = random.Random(14)
    for _ in range(300):
        n = rnd.randrange(1, 12)
        x = [float(rnd.randrange(3) + (9 if i > n // 2 and rnd.random() < 0.9 else 0)) for i in range(n)]
        assert trends.level_starts(np.array(x), 3) == plain_starts(x, 3), x


def test_planted_shift_is_found_and_steady_series_are_silent(spark):
    day = lambda k: datetime(2026, 1, 5) + timedelta(weeks=k)
    errors = {"АР": [4, 5, 4, 5, 4, 12, 11, 12, 11, 12], "КР": [7] * 10, "ОВ": [3, 4] * 5, "ВК": [5]}
    rows = [(day(k), 1, s, x, 0, 0, 0, 0, 0.5) for s, own in errors.items() for k, x in enumerate(own)]
    history = spark.createDataFrame(rows + rows[:4], "datetime timestamp_ntz, project_id long, section string, errors_coordinates long, errors_levels long,"
                                    "errors_navisworks long, errors_ws_links long, errors_checking_parameters long, correct_family double")
    assert [tuple(r) for r in trends.score_shift_points(history).collect()] == [(1, "АР", day(5), 4.4, 11.6)]
