from quayside.llm.__main__ import main
from quayside.sources.versioned import read_published


def test_publishes_query_result(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.001")
    main(["source_mix", tables_dir, str(tmp_path)])
    assert (
        read_published(spark, str(tmp_path)).count()
        == spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    )
