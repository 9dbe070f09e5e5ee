"""Test that each download stream task joins the universe once, regardless of file count. Prices are synthetic."""

from tests.support import create_df
from tickerloom.streaming.bars import ingest_downloads


def test_output_files_are_compacted_without_coalescing_join_tasks(
    spark, tmp_path, capsys
):
    (input_dir := tmp_path / "inbox").mkdir()
    for file_id in range(60):
        (input_dir / f"{file_id}_{'AB'[file_id % 2]}.csv").write_text(
            "Date,Close\n2021-01-04,1.5\n"
        )
    writer = ingest_downloads(
        spark,
        str(input_dir),
        f"{tmp_path}/bars",
        create_df(spark, [("A",)], "ticker string"),
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Coalesce" not in plan
    bars = spark.read.parquet(f"{tmp_path}/bars")
    assert sorted(row.file_id for row in bars.collect()) == list(range(0, 60, 2))
    assert len(bars.inputFiles()) <= spark.sparkContext.defaultParallelism
