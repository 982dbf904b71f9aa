"""The jobs, one module per domain: ``tags`` (posts), ``sensors``,
``counters`` (keyed integers and clicks), ``logs`` (task logs), ``patterns``,
``payloads`` (stored JSON), ``geo`` (cabs), ``graph`` (edge changes),
``sources`` (generators), ``tables`` (catalog tables), ``streams`` (stored
tables replayed as streams) and ``text`` (text files). Each job has a form
over DataFrames and a ``(spark, base_dir)`` form over stored tables; the
``*_SQL`` constants state what a job returns, for tests."""
