"""Start and stop a job's streaming queries as a single service."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsift.sources.scratch import cached


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch and passes it to `process_batch` with its ID."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_cached_batch)
    return writer.option("checkpointLocation", checkpoint)


def batch_run_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch run ID that is stable across replays and unique across streams."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{batch_id}"


class Service:
    """Runs streaming queries in stages, where each stage reads the output of upstream stages.

    `reporters` are called periodically while the service runs, and when it has caught up.
    """

    def __init__(
        self,
        *stages: Sequence[DataStreamWriter],
        reporters: Sequence[Callable[[], None]] = (),
    ):
        self.stages = stages
        self.reporters = reporters

    def then(self, downstream: Service) -> Service:
        """Return this service chained with a downstream service that reads its output."""
        return Service(
            *self.stages,
            *downstream.stages,
            reporters=[*self.reporters, *downstream.reporters],
        )

    def run(
        self,
        always_on: bool = False,
        interval: str = "10 seconds",
        report_seconds: float = 30,
    ) -> None:
        """Process available data and return, or with `always_on`, run until a query terminates."""
        if always_on:
            with self.running(interval) as queries:
                self._wait(queries, any, report_seconds)
        else:
            for stage in self.stages:
                with _running_queries(stage, availableNow=True) as queries:
                    self._wait(queries, all, report_seconds)
        self.report()

    def report(self) -> None:
        """Call the reporters now."""
        for reporter in self.reporters:
            reporter()

    def running(
        self, interval: str = "10 seconds"
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that triggers all stages every `interval` until it exits."""
        return _running_queries(
            chain.from_iterable(self.stages), processingTime=interval
        )

    def _wait(
        self, queries: list[StreamingQuery], is_done: Callable, report_seconds: float
    ) -> None:
        last_report_time = time.monotonic()
        while not is_done(query.awaitTermination(1) for query in queries):
            if time.monotonic() - last_report_time >= report_seconds:
                last_report_time = time.monotonic()
                self.report()


@contextmanager
def _running_queries(
    writers: Iterable[DataStreamWriter], **trigger
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
            stack.callback(queries[-1].stop)
        yield queries
