"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from settlebook.jobs import (
    audits,
    cleaning,
    closing,
    fees,
    insights,
    journals,
    learning,
    loading,
    matching,
    orders,
)

MODULES = (
    loading,
    cleaning,
    orders,
    fees,
    journals,
    closing,
    audits,
    insights,
    matching,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
