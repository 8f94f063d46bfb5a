"""The catalogue's batch jobs.

A job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a folder of raw
exports; jobs that only analyse the catalogue also accept a loaded warehouse. Jobs that write data
take an ``output`` folder, which defaults to scratch space.
"""
