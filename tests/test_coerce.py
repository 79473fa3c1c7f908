from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.coerce import check_supported, conform, record_map
from tidewater.schemas import USER_INFO

CELLS = [None, "", "null", "18", " 42 ", "-1", "+7", "x", "1.5", "3000000000", "2147483647", "-2147483648",
         "\t9\n", "1e3", "007"]


def _conform(spark, policy):
    df = spark.createDataFrame([(i, "u", "n", c) for i, c in enumerate(CELLS)],
                               "i int, userid string, name string, age string")
    cells = {"userid": F.col("userid"), "name": F.col("name"), "age": F.col("age")}
    rows = df.select("i", *conform(cells, USER_INFO, policy)).collect()
    return {CELLS[r.i]: (r.age, r.bad_columns) for r in rows}


def test_nullable_policy(spark):
    got = _conform(spark, "nullable")
    assert got[None] == (None, [])
    for bad in ["", "null", "x", "1.5", "3000000000", "1e3"]:
        assert got[bad] == (None, ["age"]), bad
    assert got["18"] == (18, []) and got[" 42 "] == (42, []) and got["-1"] == (-1, [])
    assert got["+7"] == (7, []) and got["\t9\n"] == (9, []) and got["007"] == (7, [])
    assert got["2147483647"] == (2147483647, []) and got["-2147483648"] == (-2147483648, [])


def test_defaults_policy(spark):
    got = _conform(spark, "defaults")
    assert got[None] == (0, []) and got[""] == (0, []) and got["null"] == (0, [])
    assert got["x"] == (None, ["age"]) and got["3000000000"] == (None, ["age"])
    assert got["18"] == (18, [])


def test_defaults_for_strings_and_dates(spark):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DateType()),
                           T.StructField("b", T.BooleanType()), T.StructField("f", T.DoubleType())])
    df = spark.createDataFrame([(None, None, "", "null"), ("", "2024-01-02", "true", "1.5"),
                                ("null", "bad", "maybe", "x")], "s string, d string, b string, f string")
    cells = {c: F.col(c) for c in "sdbf"}
    rows = df.select(*conform(cells, schema, "defaults")).collect()
    assert [r.s for r in rows] == ["null", "null", "null"]
    assert str(rows[0].d) == "1970-01-01" and str(rows[1].d) == "2024-01-02" and rows[2].d is None
    assert rows[1].b is True and rows[2].b is None and rows[0].f == 0.0 and rows[1].f == 1.5
    assert rows[2].bad_columns == ["d", "b", "f"]


def test_unsupported_target_type_is_rejected():
    schema = T.StructType([T.StructField("tags", T.ArrayType(T.StringType()))])
    try:
        check_supported(schema)
    except TypeError as e:
        assert "tags" in str(e)
    else:
        raise AssertionError("array column accepted")


def test_record_map_keeps_null_keys(spark):
    df = spark.createDataFrame([("001", None, " 18")], "userid string, name string, age string")
    rec = df.select(record_map(["userid", "name", "age"]).alias("r")).first().r
    assert rec == {"userid": "001", "name": None, "age": " 18"}
