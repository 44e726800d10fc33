"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

_PACKAGES = ("depotwatch.streaming", "depotwatch.plans", "depotwatch.models")


def get_jobs() -> dict[str, Callable]:
    """Return the jobs that take ``(spark, data_dir)``, keyed by name. Each runs to completion and returns a result."""
    return {func.__name__: func for func in _discover_functions("spark", "data_dir")}


def get_watch_jobs() -> dict[str, Callable]:
    """Return all ``watch_<name>`` functions, keyed by ``name``."""
    watch_jobs = (
        func
        for func in _discover_functions("run")
        if func.__name__.startswith("watch_")
    )
    return {func.__name__.removeprefix("watch_"): func for func in watch_jobs}


def get_description(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _discover_functions(*leading_params: str) -> Iterator[Callable]:
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                params = tuple(inspect.signature(func).parameters)[
                    : len(leading_params)
                ]
                if (
                    func.__module__ == module_info.name
                    and not name.startswith("_")
                    and params == leading_params
                ):
                    yield func
