"""Keep-first de-duplication, gap-free ids and name groups."""

from pyspark.sql import functions as F

from crumbline.operators.dedup import keep_first
from crumbline.operators.ids import assign_dense_ids
from crumbline.operators.namegroups import name_group_map


def test_keep_first_takes_smallest_order_and_groups_nulls(spark):
    rows = [(3, "a", "late"), (1, "a", "first"), (2, None, "n1"), (5, None, "n2"), (4, "b", "only")]
    df = spark.createDataFrame(rows, "src_pos long, k string, v string")
    got = {(r["k"], r["src_pos"], r["v"]) for r in keep_first(df, ["k"], ["src_pos"]).collect()}
    assert got == {("a", 1, "first"), (None, 2, "n1"), ("b", 4, "only")}


def test_keep_first_with_one_hot_key(spark):
    # One key holds most rows; the result must still be its first row.
    df = spark.range(0, 20000).select(
        (F.col("id") + 1).alias("src_pos"),
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise(F.lit("hot")).alias("k"),
    ).repartition(7)
    kept = keep_first(df, ["k"], ["src_pos"])
    hot = kept.where("k = 'hot'").first()
    assert hot["src_pos"] == 2
    assert kept.count() == 2001


def test_dense_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("page_id"), (F.col("id") * 7919 % 100003).cast("int").alias("row_pos")
    ).dropDuplicates(["page_id", "row_pos"])
    a = assign_dense_ids(base.repartition(3), ["page_id", "row_pos"], "sale_id", num_partitions=5)
    b = assign_dense_ids(base.repartition(11), ["page_id", "row_pos"], "sale_id", num_partitions=2)
    ra = {(r.page_id, r.row_pos): r.sale_id for r in a.collect()}
    rb = {(r.page_id, r.row_pos): r.sale_id for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, len(ra) + 1))
    ordered = sorted(ra)
    assert [ra[k] for k in ordered] == list(range(1, len(ra) + 1))


def test_dense_ids_with_offset(spark):
    df = spark.createDataFrame([(2, 0), (1, 5), (1, 2)], "page_id long, row_pos int")
    got = {(r.page_id, r.row_pos): r.n for r in assign_dense_ids(df, ["page_id", "row_pos"], "n", start=101).collect()}
    assert got == {(1, 2): 101, (1, 5): 102, (2, 0): 103}


def test_name_groups_ignore_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("José Silva",), ("jose silva ",), ("JOSÉ SILVA",), ("Ana",), ("Manoel",), ("Manuel",)], "n string")
    m = {r["name"]: r["group_key"] for r in name_group_map(df, "n").collect()}
    assert m["José Silva"] == m["jose silva "] == m["JOSÉ SILVA"] == "JOSÉ SILVA"
    assert m["Manoel"] != m["Manuel"]
    assert m["Ana"] == "Ana"


def test_dense_ids_with_many_partitions_use_joined_offsets(spark):
    base = spark.range(0, 6000).select((F.col("id") * 7919 % 100003).alias("k"))
    got = assign_dense_ids(base, ["k"], "n", num_partitions=5000)
    rows = sorted((r.k, r.n) for r in got.collect())
    assert [n for _, n in rows] == list(range(1, 6001))


def test_dense_ids_on_empty_input(spark):
    empty = spark.createDataFrame([], "page_id long, row_pos int")
    assert assign_dense_ids(empty, ["page_id", "row_pos"], "n").count() == 0


def test_first_place_holds_for_pages_of_any_number_and_length(spark):
    from crumbline.operators.dedup import keep_first_place

    big = 1 << 50
    rows = [("a", big, 3), ("a", 7, 9), ("a", 7, 1 << 21), ("b", big, 5), ("b", big, 4), ("c", 7, 1 << 21), ("c", 8, 0), ("d", 2, 1), ("d", 1, 2)]
    got = keep_first_place(spark.createDataFrame(rows, "k string, page_id long, row_pos int"), ["k"]).collect()
    assert {r.k: (r.page_id, r.row_pos) for r in got} == {"a": (7, 9), "b": (big, 4), "c": (7, 1 << 21), "d": (1, 2)}


def test_numbered_rows_are_read_without_a_join(spark):
    numbered = assign_dense_ids(spark.range(0, 500).select((F.col("id") % 7).alias("k"), "id"), ["id"], "n")
    assert "Join" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_dense_ids_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr("crumbline.session._TASK_ROWS", 100)
    numbered = assign_dense_ids(spark.range(0, 5000, 1, 4).select("id"), ["id"], "n")
    assert numbered.select(F.input_file_name()).distinct().count() >= 40
    assert numbered.where("n <> id + 1").count() == 0
