from payerlake.runtime import materialize, scratch_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    input_files = materialize(spark.range(3), "sample").inputFiles()
    assert input_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in input_files
    )


def test_scratch_folder_falls_back_to_sql_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    session = spark.newSession()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setattr(
        session.conf, "get", {"spark.sql.warehouse.dir": warehouse_dir}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch_folder(session, "sample").startswith(f"{warehouse_dir}/payerlake-")
