"""Simulate each run's log buffer, which flushes when it is full, when its timer expires, and on close.

Each flush resets the timer, so every batch boundary depends on all earlier ones. `shipping` uses tumbling
windows instead, which enforces the same limits without the sequential dependency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.logs.events import deduplicate_events, level_at_least
from crossdock.logs.shipping import MAX_BATCH_EVENTS, BATCH_WINDOW_SECONDS
from crossdock.operators.ordered import add_running_aggregates, running_sum
from crossdock.operators.sequential import Recurrence, State, scan_groups


def _build_buffer_recurrence(max_events: int, interval_micros: int) -> Recurrence:
    """Build the recurrence that tracks the current batch, its size, deadline and flush status after each event.

    To estimate end states, it also tracks the event time (`now`) and the time of the last event that reset the
    timer (`restarted`).
    """

    def add_event(state: Column, event: Column) -> dict[str, Column]:
        now = event["micros"]
        was_flushed = state["flushed"] == 1
        timer_expired = now >= state["deadline"]
        is_empty = (state["size"] == 0) | was_flushed | timer_expired
        size = F.when(is_empty, 1).otherwise(state["size"] + 1)
        deadline = (
            F.when(state["size"] == 0, now + interval_micros)
            .when(timer_expired & ~was_flushed, state["deadline"] + interval_micros)
            .otherwise(state["deadline"])
        )
        should_flush = (size == max_events) | (now >= deadline)
        return {
            "first_seq": F.when(is_empty, event["seq"]).otherwise(state["first_seq"]),
            "size": size,
            "deadline": F.when(should_flush, now + interval_micros).otherwise(deadline),
            "flushed": should_flush,
            "now": now,
            "restarted": F.when(should_flush, now).otherwise(state["restarted"]),
        }

    def estimate_end_state(start: State, prev_start: State, prev_end: State) -> State:
        # At a steady event rate only the timer triggers flushes, so it keeps the phase of the start state.
        if prev_end["restarted"] == prev_start["restarted"]:
            remaining_micros = (
                start["deadline"] - prev_end["now"] - 1
            ) % interval_micros + 1
            return prev_end | {
                "deadline": prev_end["now"] + remaining_micros,
                "restarted": start["restarted"],
            }
        # In a burst the timer never fires, so carried-over events shift every batch boundary. Any pause resets that offset.
        size = (
            prev_end["size"] + start["size"] - prev_start["size"] - 1
        ) % max_events + 1
        return (
            prev_end
            if size == prev_end["size"]
            else prev_end | {"size": size, "flushed": int(size == max_events)}
        )

    initial_state = dict.fromkeys(
        ("first_seq", "size", "deadline", "flushed", "now", "restarted"), 0
    )
    return Recurrence(add_event, initial_state, estimate_end_state)


def compute_buffer_flushes(
    logs: DataFrame,
    max_events: int = MAX_BATCH_EVENTS,
    seconds: int = BATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Return one row per flush of each run's buffer of INFO and higher events, with its time and `reason`.

    The timer expires `seconds` after the previous flush, or initially after the run's first event. If the buffer
    is empty at that point, the next event is flushed immediately.
    """
    events = deduplicate_events(
        logs.where(level_at_least("INFO")),
        "run_id",
        F.unix_micros("ts").alias("micros"),
    )
    buffer_states = scan_groups(
        events,
        ["run_id"],
        ["micros", "seq"],
        _build_buffer_recurrence(max_events, seconds * 1_000_000),
    )
    last_events = buffer_states.groupBy("run_id", "first_seq").agg(
        *(
            F.max_by(name, "size").alias(name)
            for name in ("size", "seq", "micros", "deadline", "flushed")
        )
    )
    one = F.lit(1)
    batches = add_running_aggregates(
        last_events,
        ["run_id"],
        ["micros", "seq"],
        batch_no=running_sum(one, "before"),
        batch_count=running_sum(one, "group"),
    )

    is_pending = F.col("flushed") == 0
    flushed_on_close = is_pending & (F.col("batch_no") == F.col("batch_count") - 1)
    flushed_at = F.when(is_pending & ~flushed_on_close, F.col("deadline")).otherwise(
        F.col("micros")
    )
    return batches.select(
        "run_id",
        F.col("batch_no").cast("int"),
        F.timestamp_micros(flushed_at).alias("flushed_at"),
        F.when(F.col("size") == max_events, "size")
        .when(flushed_on_close, "close")
        .otherwise("timer")
        .alias("reason"),
        F.col("size").cast("int").alias("event_count"),
        "first_seq",
        F.col("seq").alias("last_seq"),
    )
