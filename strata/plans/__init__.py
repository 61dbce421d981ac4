"""Reports and pipelines.  Each ``run_*`` function takes a ``SparkSession``
and the folder holding the input tables and returns the job's result as a
lazy ``DataFrame`` (jobs that must persist tables write them first)."""
