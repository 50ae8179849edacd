"""Spark jobs for a two-phase diary and wearable study.

Every job is a function ``job(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables or an already loaded :class:`~daybook.sources.study.Study`.
"""

from daybook.session import build_session
from daybook.sources.study import Study, read_study

__all__ = ["Study", "build_session", "read_study"]
