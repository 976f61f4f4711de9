"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallystream.plans import (
    accounts,
    batch,
    estimates,
    fraud,
    live,
    medallion,
    quality,
    repairs,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (medallion, batch, quality, repairs, accounts, fraud, live, estimates)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(plan).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(plan).return_annotation is DataFrame
}
