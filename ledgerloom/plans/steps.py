"""Resumable multi-step runs.

Each step is committed atomically with its checkpoint. A restart skips checkpointed steps, so a
resumed run produces the same tables and counts as an uninterrupted one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from ledgerloom.plans.common import SUCCESS, WARNING, JobResult
from ledgerloom.settings import Run
from ledgerloom.sources.warehouse import Warehouse

# Each step receives a snapshot of the warehouse as of the start of the run.
Step = Callable[[Warehouse], JobResult]


@dataclass(frozen=True)
class StepRunResult:
    """A run's ``opening`` snapshot, ``counts`` keyed by ``<step>.<table>``, and a warning code if any step warned."""

    opening: Warehouse
    counts: dict[str, float | None]
    return_code: int


def run_steps(
    warehouse: Warehouse,
    run: Run,
    checkpoint_key: str,
    steps: Mapping[str, Step],
    pinned: Sequence[str] = (),
    inputs: str = "",
) -> StepRunResult:
    """Run the pending steps in order. ``checkpoint_key`` uniquely identifies the job and its parameters.

    An incomplete run is resumed by the next run with the same key and ``inputs``, regardless of request ID.
    A completed run is not repeated for the same request ID and as-of time, since the caller may have
    stopped before receiving the result.

    The opening snapshot is reused across restarts unless another job has modified a ``pinned`` table
    since the last step. The remaining steps then use a fresh snapshot, since they could otherwise
    spend a balance that has already been consumed.
    """
    request_key = [run.request_id, run.as_of.isoformat()]
    checkpoint = warehouse.notes.get(checkpoint_key)
    is_finished = checkpoint is not None and checkpoint["done"].keys() >= steps.keys()
    if (
        checkpoint is None
        or checkpoint["inputs"] != inputs
        or is_finished
        and checkpoint["request"] != request_key
    ):
        checkpoint = {"inputs": inputs, "opened_at": warehouse.version, "done": {}}
    elif not is_finished and checkpoint["left"] != warehouse.fingerprint(pinned):
        checkpoint = {**checkpoint, "opened_at": warehouse.version}
    opening_snapshot, completed = (
        warehouse.as_of(checkpoint["opened_at"]),
        checkpoint["done"],
    )
    for step_name, step in steps.items():
        if step_name not in completed:
            with warehouse.together(step_name) as notes:
                result = step(opening_snapshot)
                completed = {
                    **completed,
                    step_name: {
                        "counts": dict(result.counts),
                        "return_code": result.return_code,
                    },
                }
                notes[checkpoint_key] = {
                    **checkpoint,
                    "request": request_key,
                    "done": completed,
                    "left": warehouse.fingerprint(pinned),
                }
    counts = {
        f"{step}.{table}": count
        for step in steps
        for table, count in completed[step]["counts"].items()
    }
    return StepRunResult(
        opening_snapshot,
        counts,
        WARNING if any(completed[step]["return_code"] for step in steps) else SUCCESS,
    )
