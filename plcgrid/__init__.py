"""plcgrid: regular, machine-enriched time series from raw controller readings, on Spark.

Subpackages:

* ``functions``: column expressions (time parsing, tag splitting, bucketing, rounding).
* ``operators``: ``DataFrame -> DataFrame`` steps of the job and its reports.
* ``sources`` / ``sinks``: CSV readers and writers with pass-through settings.
* ``streaming``: file streams that land readings exactly once.
* ``plans``: the whole job, the descriptor-driven job and ready-made queries.
"""
