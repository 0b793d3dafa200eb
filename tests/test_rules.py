"""Column rules on small made-up rows."""

from pyspark.sql import functions as F

from plumbline.functions.values import is_decimal, parse_decimal, render_value, round2, section_of
from plumbline.operators.copies import flag_suffix_copies, suffix_chains
from plumbline.operators.eav import pivot_attributes
from plumbline.sources.ingest import shared_parameter_ingest


def test_sections(spark):
    names = ["X_КР_АР", "X-КЖ", "X_ар", "XАР", None, "П1_К4_ТЭ_R2", "П_АПТ", "П_ВНС_КФ"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(section_of("file_name")).collect()]
    assert got == ["АР", "КР", "Прочее", "Прочее", None, "АР", "СС", "ВК"]


def test_value_rendering(spark):
    rows = [
        (7, 1, None, None, 1.0, None), (7, 2, None, None, 0.5, None), (7, 2, None, None, 1234567.123456789, None),
        (7, 2, None, None, -0.00000001, None), (7, 1, 5, None, None, None), (7, 2, None, None, None, None),
        (-1002053, 2, None, "Стены", 3.0, "x"), (7, 0, None, None, None, "показ"), (7, None, None, "т", 1.0, None),
        (7, 2, None, None, 2.675, None), (7, 2, None, None, -1.00000005, None),
    ]
    df = spark.createDataFrame(rows, "parameter_id long, data_value_type int, value_int long, value_str string, "
                                     "value_double double, as_value_str string")
    got = [r[0] for r in df.select(render_value()).collect()]
    assert got == ["1.00", "0.50", "1234567.1234568", "0.00", "5.00", None, "Стены", "показ", "т", "2.675",
                   "-1.0000001"]


def test_numbers(spark):
    texts = ["1", " -2.5 ", "1e3", "+.5", "5.", "1d", "abc", "", "1,5", None, "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(is_decimal("t"), parse_decimal("t")).collect()]
    assert got == [(True, 1.0), (True, -2.5), (True, 1000.0), (True, 0.5), (True, 5.0), (False, None),
                   (False, None), (False, None), (False, None), (None, None), (False, None)]


def test_round_as_binary_double(spark):
    df = spark.createDataFrame([(2.675,), (1 / 40,), (0.125,), (1.005,), (-2.675,)], "x double")
    assert [r[0] for r in df.select(round2("x")).collect()] == [2.67, 0.03, 0.12, 1.0, -2.67]


def test_copies(spark):
    names = spark.createDataFrame([(1, "Дверь"), (1, "Дверь1"), (1, "Дверь 2"), (1, "Дверь12"), (2, "Дверь1"),
                                   (1, None), (1, "")], "project_id long, family_name string")
    flags = {(r[0], r[1]): r[2] for r in flag_suffix_copies(names, ["project_id"]).collect()}
    assert flags == {(1, "Дверь"): False, (1, "Дверь1"): True, (1, "Дверь 2"): False, (1, "Дверь12"): True,
                     (2, "Дверь1"): False, (1, ""): False}
    chains = {(r[0], r[1]): (r[2], r[3]) for r in suffix_chains(names, ["project_id"]).collect()}
    assert chains[(1, "Дверь12")] == ("Дверь", 2)
    assert chains[(1, "Дверь1")] == ("Дверь", 1)
    assert chains[(1, "Дверь")] == ("Дверь", 0)
    assert chains[(2, "Дверь1")] == ("Дверь1", 0)


def test_copy_chains_match_brute_force(spark):
    import random

    rnd = random.Random(3)
    base = ["Д", "Дв", "Две", "Окно", "Ок", "О", "", "Люк"]
    names = set(base)
    for _ in range(40):
        names.add(rnd.choice(base) + "".join(rnd.choice("12аб ") for _ in range(rnd.randint(0, 3))))
    df = spark.createDataFrame([(1, n) for n in names], "project_id long, family_name string")
    got = {r[1]: (r[2], r[3]) for r in suffix_chains(df, ["project_id"]).collect()}
    for n in names:
        cur, steps = n, 0
        while len(cur) > 0 and cur[:-1] in names:
            cur, steps = cur[:-1], steps + 1
        assert got[n] == (cur, steps), n


def test_pivot_keeps_multiplicity_and_nulls(spark):
    rows = [(1, "Уровень", None), (1, "Уровень", None), (1, "a", "Имя"), (1, "b", "Имя"), (1, None, "Фасад"),
            (2, "Уровень", None), (3, "x", "Имя")]
    df = spark.createDataFrame(rows, "element_id long, value string, parameter_name string")
    out = pivot_attributes(df, ["element_id"], F.col("value") == "Уровень", {"name": "Имя", "elev": "Фасад"})
    got = sorted((r["element_id"], r["name"], r["elev"], r["elev_present"]) for r in out.collect())
    assert got == [(1, "a", None, True), (1, "a", None, True), (1, "b", None, True), (1, "b", None, True),
                   (2, None, None, False)]


def test_shared_parameter_text(spark):
    # Made-up registry lines: a byte-order mark, CR endings, a ragged record and a repeated GUID.
    lines = ["﻿# header", "*PARAM\tGUID\tNAME", "PARAM\tg1\tМарка\tTEXT\r", "  PARAM\tg2\r\n", "",
             "param\tg3\tx", "PARAM\tg1\tМарка 2\t"]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = [(r[0], r[1], r[2]) for r in shared_parameter_ingest(df).orderBy("line_no").collect()]
    assert got == [(3, "g1", "Марка"), (4, "g2", None), (7, "g1", "Марка 2")]
