import pytest

from rowsteward.cli import main
from rowsteward.llm.__main__ import JOBS
from tests.support import values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], JOBS)
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
    ],
)
def test_saved_output_has_one_row_per_key(spark, small_dir, tmp_path, job, table, key):
    output_path = str(tmp_path / "result")
    main([job, small_dir, "--save", output_path], JOBS)
    keys = spark.read.parquet(f"{small_dir}/{table}.parquet").select(key).distinct()
    assert values(spark.read.parquet(output_path), key) == values(keys, key)
