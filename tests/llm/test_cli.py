import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import generate_text
from tidewire.llm.cli import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_parquet_output(spark, tmp_path):
    texts = [generate_text(1, 13), generate_text(2, 13), generate_text(1, 13) + " more"]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    main(
        ["similar_documents", "--data", str(tmp_path), "--output", f"{tmp_path}/pairs"]
    )
    assert spark.read.parquet(f"{tmp_path}/pairs").collect() == [(1, 3, 9, 0.9)]
