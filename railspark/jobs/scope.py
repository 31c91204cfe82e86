"""Decorators that manage the lifetime of a job's intermediate tables."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from railspark.plans.checkpoints import temporary_pins
from railspark.plans.joins import small_broadcasts
from railspark.sources.store import Store

P = ParamSpec("P")


def batch_job(
    run: Callable[Concatenate[Store, P], None],
) -> Callable[Concatenate[Store, P], None]:
    """Clean up a job's checkpoints on exit, when its results are already in the store."""

    @wraps(run)
    def wrapper(store: Store, *args: P.args, **kwargs: P.kwargs) -> None:
        with temporary_pins(store.spark):
            run(store, *args, **kwargs)

    return wrapper


def booking_job(
    run: Callable[Concatenate[Store, P], None],
) -> Callable[Concatenate[Store, P], None]:
    """Apply `batch_job` and limit broadcast size, for joins of many narrow per-booking tables."""

    @wraps(run)
    def wrapper(store: Store, *args: P.args, **kwargs: P.kwargs) -> None:
        with small_broadcasts(store.spark):
            run(store, *args, **kwargs)

    return batch_job(wrapper)
