"""Repair and replay invalid messages."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewire.operators.decode import encode_json_records
from tidewire.operators.repair import OUTCOMES_SCHEMA, REPLAYED, repair_invalid
from tidewire.sources.schemas import MESSAGE_SCHEMA
from tidewire.sources.topics import Topic
from tidewire.tables.journal import Journal
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import temporary_tables


@temporary_tables()
def repair_and_replay(source: Topic, target: Topic, folder: str) -> DataFrame:
    """Repair the invalid committed records in ``source`` and publish those whose event has no valid record.

    Return the outcome of every invalid record so far; rejected records form the quarantine. Outcomes are persisted
    in ``folder`` before publishing, so a restart after an interruption resends the same batch and a rerun after
    success sends nothing.
    """
    outcomes = LoadFolder(source.spark, f"{folder}/outcomes", OUTCOMES_SCHEMA)
    publish_journal = Journal(source.spark, f"{folder}/sent")
    outcomes.append(
        repair_invalid(source.read(committed_only=True), outcomes.read()),
        f"repair-{uuid.uuid4().hex}",
    )
    high_watermark = (publish_journal.latest() or {"through": -1})["through"]
    for load in outcomes.loads():
        if load.number > high_watermark:
            replayed = outcomes.read([load]).where(col("outcome") == REPLAYED)
            target.publish(
                encode_json_records(replayed.select(MESSAGE_SCHEMA.names)), load.label
            )
            publish_journal.append({"through": load.number})
    return outcomes.read()
