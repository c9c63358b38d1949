"""A retail order warehouse on PySpark.

Operational tables are ingested into Bronze, reduced to clean current rows in Silver and modelled as a
star schema that feeds reports, access policies and quality checks. `orderlake.jobs` lists every
runnable job, and `orderlake.plans.daily.run_warehouse` runs the full pipeline.
"""

__version__ = "0.1.0"
