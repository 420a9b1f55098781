"""Looking at physical plans."""

import re
import threading
from contextlib import contextmanager

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "FlatMapGroupsInPandas",
)
_current = threading.local()


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_frames():
    """Collects every DataFrame that this thread checkpoints or publishes meanwhile."""
    _current.frames = []
    try:
        yield _current.frames
    finally:
        del _current.frames


def with_frame_recording(function, frames_in):
    """Wrap a function so that it reports the DataFrames among its arguments to ``recorded_frames``."""

    def wrapper(*arguments):
        getattr(_current, "frames", []).extend(frames_in(*arguments))
        return function(*arguments)

    return wrapper


def assert_scalable(frames):
    """No pairing of all rows, no row-at-a-time Python, and no window over a whole table."""
    for plan in map(physical_plan, frames):
        assert [
            operator for operator in _UNSCALABLE_OPERATORS if operator in plan
        ] == []
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
        )
