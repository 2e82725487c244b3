"""The command line runs curation, reports and SQL in the current session."""

from motionlake.__main__ import main
from motionlake.lake import Lake
from motionlake.plans.curation import PUBLISHED


def test_attach_registers_existing_folders_only(spark, sf0001):
    from motionlake.plans.curation import curate, register_landing_files

    base = Lake.from_session(spark)
    lake = Lake(spark, base.scratch("attach"), "attach_test")
    register_landing_files(lake, sf0001)
    curate(lake, mode="literal")
    fresh = Lake(spark, lake.root, "attach_again")
    names = fresh.attach({**PUBLISHED, "never_published": ("curated", "parquet")})
    assert sorted(names) == sorted(PUBLISHED)
    assert fresh.table("customer_trusted").count() == lake.table("customer_trusted").count()


def test_curate_from_json_folders(spark, capsys, tmp_path):
    # Made-up deliveries: one consenting owner, a reading and a step at the same instant; one line is broken, one repeats a key.
    lines = {
        "customer_landing": ['{"email":"x","email":"a@example.com","serialNumber":"s","shareWithResearchAsOfDate":1}', "broken"],
        "accelerometer_landing": ['{"user":"a@example.com","timeStamp":5,"x":0.5,"y":0,"z":1}'],
        "step_trainer_landing": ['{"sensorReadingTime":5,"serialNumber":"s","distanceFromObject":7}'],
    }
    for name, text in lines.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text("\n".join(text))
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    try:
        main(["curate", "--landing", str(tmp_path), "--format", "json"])
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
    shown = [[c.strip() for c in row.split("|")[2:4]] for row in capsys.readouterr().out.splitlines() if row.startswith("|")]
    assert shown[1:] and all(count == "1" for _, count in shown[1:]), shown


def test_quality_reports_run_by_name(spark, sf0001, capsys):
    main(["report", "landing_null_profile", "--landing", sf0001])
    assert "customer_landing" in capsys.readouterr().out
