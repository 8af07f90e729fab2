"""Check that streaming results do not depend on micro-batch boundaries or restarts."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql
from tests.support.plans import PLANS, SQL
from tests.support.records import append_parquet_file
from tidewire.plans import dataset

STREAMS = [
    "change_apply_replica",
    "change_maintained_view",
    "change_routing",
    "emotion_drift_monitor",
    "emotion_inference_stream",
    "ingest_folder_stream",
    "lake_ingest_staged",
    "messages_per_second_view",
    "sentiment_rolling_text",
    "sentiment_stream",
    "stream_dedup_events",
    "stream_emotion_minute_view",
    "stream_enrich_fanout",
    "stream_late_split",
    "stream_origin_sessions",
    "stream_origin_status",
    "stream_result_join",
    "stream_sliding_sentiment",
    "topic_archive_raw",
    "topic_export_csv",
    "topic_resume_from_offsets",
    "validate_messages",
    "view_json_export",
]

# The column that defines arrival order for each streamed table. Event and record times can arrive out of order.
INCREMENTAL_COLUMNS = {
    "message_topic": "record_offset",
    "emotion_topic": "record_offset",
    "change_topic": "record_offset",
    "source_files": "file_id",
}
NUM_INCREMENTS = 3


def remove_last_checkpoint_commit(work_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in work_dir.glob("*/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_after_incremental_runs_and_batch_replay(
    spark, configure, odd_tables, tmp_path, name
):
    configure({"spark.sql.shuffle.partitions": 2})
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"

    def get_fixed_folder(_, purpose):
        return str(work_dir / purpose)

    for increment in range(NUM_INCREMENTS):
        for path in Path(odd_tables).iterdir():
            table = pq.read_table(path)
            if path.stem in INCREMENTAL_COLUMNS:
                size = -(-len(table) // NUM_INCREMENTS)
                append_parquet_file(
                    data_dir / path.name,
                    table.sort_by(INCREMENTAL_COLUMNS[path.stem]).slice(
                        increment * size, size
                    ),
                )
            elif increment == 0:
                append_parquet_file(data_dir / path.name, table)
        if increment == NUM_INCREMENTS - 1:
            remove_last_checkpoint_commit(work_dir)
        with (
            patch(f"{PLANS[name].__module__}.new_folder", get_fixed_folder),
            patch.object(dataset, "new_folder", get_fixed_folder),
        ):
            result_df = PLANS[name](spark, str(data_dir))

    assert len(list(work_dir.glob(f"*/checkpoint/commits/{NUM_INCREMENTS - 1}"))) > 0
    assert_matches_sql(result_df, SQL[name], odd_tables)
