"""Micro-batch ingestion: decode messages once and quarantine those that fail to decode."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brewatlas.operators.messages import get_invalid_messages
from brewatlas.sources.stores import AppendTable
from brewatlas.workspace import CheckpointedFrame, save

# The producer may have set the timestamp. One that is far ahead of the local clock must not advance stream time.
IS_FUTURE_DATED = "(received_at > current_timestamp() + INTERVAL 1 MINUTE)"

log = logging.getLogger(__name__)


def ingest_batch(
    decoded: DataFrame, quarantine: AppendTable, batch_id: int, **metrics: str
) -> CheckpointedFrame:
    """Materialize a decoded batch, then log and quarantine invalid messages. Only invalid rows retain their payload."""
    batch = save(
        decoded.withColumn("payload", expr("if(valid, NULL, payload)")),
        invalid="count_if(NOT valid)",
        **metrics
    )
    if batch.metrics["invalid"]:
        log.warning(
            "set %d of %d messages aside in %s",
            batch.metrics["invalid"],
            batch.rows,
            quarantine.path,
        )
        quarantine.append(get_invalid_messages(batch.frame).hint("rebalance"), batch_id)
    return batch
