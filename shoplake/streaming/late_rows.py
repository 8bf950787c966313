"""Count the rows that watermarks drop, over all batches of all streams of a session."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

LATE_ROWS = "job string, step int, operator string, input string, batch_id bigint, rows_in bigint, rows_dropped bigint, watermark string"


class LateRowListener(StreamingQueryListener):
    """Notes each batch as Spark reports it, so no batch is missed however long a stream runs.

    Register it with ``spark.streams.addListener`` before the streams start. A stateful step
    that has one input drops that input's late rows; ``watch`` gives steps the names of their inputs.
    """

    def __init__(self):
        self.rows: list[tuple] = []
        self.names: dict[str, tuple[str, list[str]]] = {}
        self.ended: set[str] = set()
        self.changed = threading.Condition()

    def watch(self, job: str, query, inputs: list[str] | None = None) -> None:
        """Report ``query`` as ``job``, and its stateful steps, from the result back to the sources, by ``inputs``."""
        self.names[str(query.id)] = (job, inputs or [])

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        with self.changed:
            for step, operator in enumerate(progress.stateOperators):
                self.rows.append((str(progress.id), progress.name, step, operator.operatorName, progress.batchId,
                                  progress.numInputRows, operator.numRowsDroppedByWatermark, progress.eventTime.get("watermark")))

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def await_reports(self, query, seconds: float = 60) -> bool:
        """Wait until all reports of an ended query are in."""
        with self.changed:
            return self.changed.wait_for(lambda: str(query.runId) in self.ended, seconds)

    def take(self, spark: SparkSession) -> DataFrame:
        """The batches reported since the last call, one row for each stateful step. Append them to a table to keep them."""
        with self.changed:
            taken, self.rows = self.rows, []
        rows = []
        for query_id, name, step, operator, *numbers in taken:
            job, inputs = self.names.get(query_id, (name or query_id, []))
            rows.append((job, step, operator, inputs[step] if step < len(inputs) else None, *numbers))
        return spark.createDataFrame(rows, LATE_ROWS)
