"""Match messages to their responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tidewire.functions.times import micros_to_millis
from tidewire.operators.sequences import KeyOrder, running_max, total
from tidewire.sources.schemas import OFFSET_COLUMNS
from tidewire.workspace import materialize

# Marker types on an event's timeline, in the tie-break order required by the reverse-chronological scan.
_DEADLINE, _ANSWER, _SENT = range(3)


def match_responses(records: DataFrame, timeout_us: int) -> DataFrame:
    """Count each message record's responses within ``timeout_us`` as ``answers``, with the first one's ``latency_ms``.

    ``records`` has ``event_id``, ``recorded_us`` and ``is_answer`` columns. A join would pair every duplicate of
    a message with every duplicate of its response. Instead, each event's timeline is scanned once in reverse: a
    message's responses are those between its deadline and its send time.
    """

    def make_marker(kind: int, delay_us: int = 0) -> Column:
        return struct(
            (-col("recorded_us") - delay_us).alias("time_back"), lit(kind).alias("kind")
        )

    markers = when(col("is_answer"), array(make_marker(_ANSWER))).otherwise(
        array(make_marker(_SENT), make_marker(_DEADLINE, timeout_us))
    )
    timeline = materialize(records.select("event_id", *OFFSET_COLUMNS, inline(markers)))
    reverse_order = KeyOrder(["event_id"], ["time_back", "kind", *OFFSET_COLUMNS])
    is_response = col("kind") == _ANSWER
    is_sent = col("kind") == _SENT
    running_stats = reverse_order.look_back(
        reverse_order.split(timeline),
        passed=total(is_response.cast("int")),
        nearest=running_max(when(is_response, col("time_back"))),
    )
    matched = (
        running_stats.where(~is_response)
        .groupBy(*OFFSET_COLUMNS, "event_id")
        .agg(
            (F.max("passed") - F.min("passed")).alias("answers"),
            F.max(
                when(is_sent, micros_to_millis(col("time_back") - col("nearest")))
            ).alias("latency_ms"),
        )
    )
    return matched.withColumn("latency_ms", when(col("answers") > 0, col("latency_ms")))
