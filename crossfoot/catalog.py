"""Query registry. Each query takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crossfoot.plans.breaks import queries as breaks
from crossfoot.plans.current import queries as current
from crossfoot.plans.estimates import queries as estimates
from crossfoot.plans.feeds import queries as feeds
from crossfoot.plans.mail import queries as mail
from crossfoot.plans.matching import queries as matching
from crossfoot.plans.models import queries as models
from crossfoot.plans.report import queries as report
from crossfoot.plans.trends import queries as trends
from crossfoot.streaming import queries as streaming

_MODULES = (
    report,
    feeds,
    mail,
    breaks,
    matching,
    trends,
    current,
    streaming,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
