"""Job registry, keyed by name. A job is a public function whose first parameters are ``spark`` and ``source_dir``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimtrail.plans import (
    coverage,
    facilities,
    identity,
    loads,
    mart,
    matching,
    outcomes,
    predictions,
    quality,
    reports,
)
from claimtrail.streaming import claims, live_mart, orders

Job = Callable[..., DataFrame]

_MODULES = (
    reports,
    matching,
    outcomes,
    coverage,
    facilities,
    identity,
    loads,
    mart,
    quality,
    predictions,
    orders,
    claims,
    live_mart,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
