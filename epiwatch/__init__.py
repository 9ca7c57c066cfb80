"""epiwatch: outbreak surveillance analytics on Apache Spark.

Case counts by place and day arrive from several independent feeds. This
package loads them under declared schemas, cleans and deduplicates them,
and answers the usual surveillance questions (regional totals, growth,
rates, rankings, peaks, severity classes, source reconciliation) as lazy
Spark DataFrames, so the work stays on the cluster from scan to sink.

Layout:

* ``epiwatch.sources``   declared schemas, table readers and writers, stored tables
* ``epiwatch.functions`` column expressions shared by the operators
* ``epiwatch.operators`` DataFrame -> DataFrame analyses
* ``epiwatch.plans``     jobs over a folder of source tables, one per report
* ``epiwatch.streaming`` Structured Streaming jobs over the daily feeds
"""

__version__ = "0.1.0"
