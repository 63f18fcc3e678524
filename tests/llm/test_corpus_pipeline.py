import corpus_pipeline


def test_rows_with_missing_or_repeated_ids(spark, tmp_path):
    # All texts here are made up for the test.
    copied, leaked, clean = (" ".join(f"{name}{k}" for k in range(40)) for name in ("copy", "leak", "clean"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect()), key=str)

    rows = [(None, copied), (7, copied), (5, copied), (5, copied), (None, clean), (None, clean), (5, leaked), (None, None), (8, "")]
    assert left(corpus_pipeline.drop_near_duplicates, rows) == sorted([(5, copied), (None, clean), (5, leaked), (None, None), (8, "")], key=str)
    rows = [(None, leaked), (5, "so " + leaked), (5, clean), (None, clean), (None, None)]
    assert left(corpus_pipeline.drop_leaks, rows) == sorted([(5, clean), (None, clean), (None, None)], key=str)
