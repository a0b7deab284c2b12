"""Serialize task code for executors that do not have this package installed."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Task = TypeVar("Task", bound=Callable)


def runs_on_executors(task: Task) -> Task:
    """Register the module of ``task`` for pickling by value, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[task.__module__])
    return task
