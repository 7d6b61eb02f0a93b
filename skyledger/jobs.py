"""Discovery and argument parsing for jobs that run by name on a directory of tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans, streaming
from skyledger.functions.ranges import Range

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Find all public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= dict(inspect.getmembers(module, _is_job))
    return jobs


def parse_arguments(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into a job's optional arguments. Ranges use ``start..end``."""
    optional_params = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in optional_params:
            raise ValueError(
                f"{job.__name__} takes {', '.join(optional_params) or 'no arguments'}"
            )
        job_kwargs[name] = _parse_as_default_type(
            optional_params[name].default, raw_value
        )
    return job_kwargs


def _parse_as_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, Range):
        start, _, end = raw_value.partition("..")
        return Range(
            _parse_as_default_type(default.start, start),
            _parse_as_default_type(default.end, end),
        )
    if isinstance(default, date):
        return default.fromisoformat(raw_value)
    return raw_value if default is None else type(default)(raw_value)


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
        and member.__module__.startswith((plans.__name__, streaming.__name__))
    )
