"""Job registry, keyed by name.

A job is any public function in the modules below whose first two parameters are (spark, data_dir).
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfork.models import demand, labelling, outcomes, segments
from tallyfork.plans import (
    catalog,
    cleaning,
    closing,
    delivery,
    documents,
    facts,
    full_run,
    lines,
    loading,
    quarantine,
    stage_files,
    updates,
    upkeep_cycle,
    warehouse,
)
from tallyfork.reports import (
    analysts,
    charges,
    duplicates,
    feed_health,
    menu,
    reconciliation,
    sales,
    service,
    sketches,
    upkeep,
)
from tallyfork.streaming import arrivals, items, orders, rate_shifts, visits

_MODULES = (
    *(
        full_run,
        delivery,
        loading,
        quarantine,
        cleaning,
        lines,
        catalog,
        facts,
        stage_files,
        closing,
    ),
    *(updates, upkeep_cycle, warehouse, documents),
    *(arrivals, orders, items, rate_shifts, visits),
    *(
        reconciliation,
        duplicates,
        upkeep,
        feed_health,
        sales,
        charges,
        service,
        menu,
        analysts,
        sketches,
    ),
    *(labelling, outcomes, demand, segments),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
