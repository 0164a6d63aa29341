import pyarrow.parquet as pq

from fleetmart.llm.__main__ import main


def test_cli_writes_full_query_result(spark, corpus, corpus_dir, tmp_path):
    main(["personal_data_spans", "--data", corpus_dir, "--output", f"{tmp_path}/spans"])
    assert pq.read_table(tmp_path / "spans").num_rows == len(corpus)
