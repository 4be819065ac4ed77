import pytest
from pyspark.sql import functions as F

from modulake.functions import abr_of, strip_bom, type_suffix, whole_int


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1", 1), ("01", 1), (" 7 ", 7), ("3.0", 3), ("3.", 3), ("+5", 5), ("-12", -12), ("10.000", 10),
        ("2.5", None), ("1a", None), ("", None), (" ", None), ("1e3", None), ("0x10", None), ("1_000", None),
        ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648), (None, None),
        ("\t42\n", 42), ("٣", None),
    ],
)
def test_whole_number_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(whole_int("v").alias("a"), whole_int(F.col("v")).alias("b")).first() == (expected, expected)


def test_module_name_parts(spark):
    rows = [("AAA",), ("AAA.commentaries",), ("a.b.dictionary",), ("Q'9+ 文",), ("Z.notes",)]
    df = spark.createDataFrame(rows, "m string").select("m", abr_of("m").alias("abr"), type_suffix("m").alias("t"))
    got = {r.m: (r.abr, r.t) for r in df.collect()}
    assert got == {
        "AAA": ("AAA", "bible"), "AAA.commentaries": ("AAA", "commentaries"), "a.b.dictionary": ("a", "dictionary"),
        "Q'9+ 文": ("Q'9+ 文", "bible"), "Z.notes": ("Z", "notes"),
    }


def test_strip_bom_removes_one_mark_only(spark):
    bom = "\ufeff"
    df = spark.createDataFrame([(bom + "{}",), (bom + bom + "{}",), (" {}",)], "p string")
    assert [r[0] for r in df.select(strip_bom("p")).collect()] == ["{}", bom + "{}", " {}"]
