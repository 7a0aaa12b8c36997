"""dqimpact: measure data-quality problems across a pool of labelled datasets and
explain how they affect classifier accuracy, as Spark DataFrame jobs.

Layout:

* ``sources``   – reading the pool, landing CSV lines, catalogues; writing result tables.
* ``functions`` – column expressions shared by the operators (hash order, quantile bins, names).
* ``operators`` – DataFrame -> DataFrame building blocks (splits, measures, learners, strata, ...).
* ``plans``     – jobs that read a folder of tables and compose operators end to end.
* ``streaming`` – Structured Streaming jobs over the run logs and landing lines.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
