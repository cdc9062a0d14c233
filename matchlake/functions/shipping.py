"""Distribute Python helper modules to executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
