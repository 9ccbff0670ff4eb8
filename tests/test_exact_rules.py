"""Rules that must not merge different values, lose a request, or start work early."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.functions import fleet as ff
from aerolake.functions import registry as rf
from aerolake.plans import registry, submissions


def canonical(spark, cells: list[str]) -> dict[str, str]:
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    return {row["cell"]: row["canon"] for row in df.withColumn("canon", rf.canonical_cells(["cell"])[0]).collect()}


def test_different_cells_have_different_canonical_texts(spark):
    cells = ["1E-30", "0", "123456789012345678901", "123456789012345678902", "['a'] ['b']", "['a']", "['a,None,b']",
             "['a', None]", "10E500", "10E501", "-5", "5", "1E-19", "[" + " " * 40 + "'x', 'y']"]
    found = canonical(spark, cells)
    assert len(set(found.values())) == len(cells)
    assert found["['a,None,b']"] == "a,None,b"
    assert found["[" + " " * 40 + "'x', 'y']"] == "x|y"


def test_equal_numbers_share_a_canonical_text(spark):
    for same in (["007", "7", "7.0", "+7", "70e-1"], ["10E50", "1e51", "0100E49"], ["0", "0.00", "-0", "0E9"],
                 ["1234567890123456789012", "1234567890123456789012.0"], ["['b', 'a']", "['a','b']"]):
        assert len(set(canonical(spark, same).values())) == 1


def test_model_prefers_a_with_digits(spark):
    names = {"BOEING 737 A320": "A320", "BOEING 777-300": "777", "A 32": None, "AIRBUS A330": "A330"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r["name"]: r["model"] for r in df.withColumn("model", ff.model_of("name")).collect()} == names


def test_a_batch_sent_twice_keeps_its_keys_and_lands_once(spark, small, tmp_path):
    forms = spark.read.parquet(f"{small}/intake_forms.parquet")
    again = forms.withColumn("batch_id", F.col("batch_id") + 1_000_000)      # the same requests sent again
    folder = str(tmp_path / "tables")
    forms.unionByName(again).write.parquet(f"{folder}/intake_forms.parquet")
    for name in ("attachments", "declared_tags", "submission_files"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    once, twice = (submissions.submission_intake(spark, root, out_root=str(tmp_path / out))
                   for root, out in ((small, "one"), (folder, "two")))
    rows = twice.select("batch_id", "pos").collect()
    assert len(rows) == len(set(rows)) == 2 * once.count() > 0
    landed = submissions.read_contributed_folder(spark, str(tmp_path / "two" / "accepted"))
    assert landed.count() == once.select("path", "pos").distinct().count()


def test_building_a_query_starts_no_job_on_its_rows(spark, small):
    spark.sparkContext.setJobGroup("building", "plans only")
    registry.registry_field_changes(spark, small)
    submissions.batch_routing(spark, small)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 8      # one per table, to read its schema
