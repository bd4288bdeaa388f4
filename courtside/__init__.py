"""College basketball standings, scoreboards and ratings as Spark jobs.

``courtside.plans`` contains the runnable jobs. They read through ``sources``, apply the
DataFrame transformations in ``operators``, ``ratings``, ``models`` and ``streaming``, and write
their results through ``sinks``.
"""

__version__ = "0.1.0"
