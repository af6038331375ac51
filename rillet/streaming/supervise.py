"""Running several streams side by side and being told when one fails."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql.streaming import StreamingQuery


def supervise(flows: dict[str, Callable[[], StreamingQuery]],
              on_failure: Callable[[str, Exception], None]) -> dict[str, Future]:
    """Starts every flow and watches it without blocking the caller.

    A flow is a function that starts a query.  When it cannot start, or its query stops
    with an error, ``on_failure`` gets its name and the cause, once; the other flows go
    on.  Each future is done when its flow has ended: True after a regular end, False
    after a failure.
    """
    def watch(name: str, start: Callable[[], StreamingQuery]) -> bool:
        try:
            start().awaitTermination()
            return True
        except Exception as cause:
            on_failure(name, cause)
            return False

    pool = ThreadPoolExecutor(max_workers=max(1, len(flows)), thread_name_prefix="flow")
    watched = {name: pool.submit(watch, name, start) for name, start in flows.items()}
    pool.shutdown(wait=False)
    return watched
