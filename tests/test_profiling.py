from staylake import jobs
from staylake.operators.profiling import profile_table


def test_exploration_report_of_a_small_table(spark):
    table = spark.createDataFrame([(i, None if i == 3 else i / 2, "ab"[i % 2]) for i in range(7, -1, -1)],
                                  "id long, size double, name string")
    rows = {r.column_name: r for r in profile_table({"t": table, "u": spark.range(1).toDF("id")}).collect() if r.table_name == "t"}
    assert list(rows) == ["id", "size", "name"]
    assert rows["id"].preview == ["0", "1", "2", "3", "4"] and rows["size"].preview == ["0.0", "0.5", "1.0", None, "2.0"]
    assert (rows["size"].present, rows["size"].missing, rows["size"].num_max, rows["id"].p50) == (7, 1, 3.5, 3.5)
    assert (rows["name"].top, rows["name"].freq, rows["name"].distinct_values, rows["name"].num_min) == ("a", 4, 2, None)


def test_guessed_csv_types_keep_the_values(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    typed = jobs.typed_csv_read(spark, folder)
    source = spark.read.parquet(f"{folder}/bookings.parquet")
    types = dict(typed.dtypes)
    assert types["booking_id"] in ("int", "bigint") and types["booking_status"] == "string"
    assert types["updated_at"].startswith("timestamp")
    columns = [typed[c].cast(kind).alias(c) for c, kind in source.dtypes]
    back = typed.select(*columns)
    assert back.exceptAll(source).count() == source.exceptAll(back).count() == 0
