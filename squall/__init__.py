"""squall: Spark-native cleaning and impact ranking for tables of event records.

The package turns raw severe-weather style records (free-text labels, dirty
dates, damage amounts with magnitude codes) into a clean fact table and ranks
event types by their human and economic impact.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
whole analysis is one lazy plan that Catalyst optimises and the cluster runs.

Layout:

* ``functions``  column expressions (date parsing, exact casts, collation keys)
* ``sources``    readers, writers and the load-once staging step
* ``operators``  reusable table operators (labels, magnitudes, periods, ranking,
                 quality checks, sketches, clustering, learning)
* ``plans``      the storm-impact analysis wired from the operators, one
                 function per published job taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the cleaning and reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
