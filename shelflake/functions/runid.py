"""Run ids: the logical time of one snapshot, written ``yyyyMMdd_HHmmss`` in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_ID_FORMAT = "yyyyMMdd_HHmmss"
RUN_ID_SHAPE = r"^[0-9]{8}_[0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def logical_time(run_id: Column | str) -> Column:
    """The run's logical UTC timestamp; NULL unless the id names a real calendar time."""
    c = _col(run_id)
    return F.when(c.rlike(RUN_ID_SHAPE), F.try_to_timestamp(c, F.lit(RUN_ID_FORMAT)))


def is_valid(run_id: Column | str) -> Column:
    """True exactly when the run id is a valid ``yyyyMMdd_HHmmss`` time."""
    return F.coalesce(logical_time(run_id).isNotNull(), F.lit(False))


def logical_date(run_id: Column | str) -> Column:
    """The run's logical date; NULL if the id is malformed."""
    return F.to_date(logical_time(run_id))


def date_text(run_id: Column | str) -> Column:
    """The run's logical date as ``yyyy-MM-dd`` text; NULL if the id is malformed."""
    return F.date_format(logical_time(run_id), "yyyy-MM-dd")


def partition_values(run_id: Column | str) -> dict[str, Column]:
    """Zero-padded year, month and day partition values taken from the run id; NULL if it is malformed."""
    valid = logical_time(run_id).isNotNull()
    return {name: F.when(valid, F.substring(_col(run_id), *at)) for name, at in {"year": (1, 4), "month": (5, 2), "day": (7, 2)}.items()}
