"""citydesk: a PySpark library that turns repeatedly loaded city service-request
records into a tested dimensional model.

Layers:

* ``functions``  -- Column-level helpers (surrogate keys, strict casts, calendar parts).
* ``operators``  -- generic DataFrame -> DataFrame operators (latest version per key,
  best row per group, lookups, Type 2 history, data-quality checks, gaps, sessions).
* ``sources``    -- readers and writers: raw tables, the request API's pages, the calendar.
* ``plans``      -- the service-request models composed from the operators: staging,
  the star schema, history reports, KPIs, audits and analytics.
* ``streaming``  -- Structured Streaming versions of landing and of the keyed state.
* ``jobs``       -- one function per published query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
