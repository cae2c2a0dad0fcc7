"""lumbung: reusable Spark jobs for a small-store analytics workload.

The package turns raw tables, text files and event streams into cleaned
tables, word counts, descriptive statistics, model features, fitted models
and live sales totals.  Every operator is a function from DataFrame to
DataFrame built on Spark SQL, MLlib and Structured Streaming, so the same
code runs on a laptop and on a cluster.

Layout
------
functions   column expressions (tokenizers, JSON codecs, strict time parsing)
operators   DataFrame -> DataFrame building blocks (cleaning, statistics,
            features, models, keyed upserts)
sources     readers and writers (tables, landed files, CSV, documents,
            relational import, message topics)
streaming   Structured Streaming jobs (running totals, windows, log sinks)
plans       named end-to-end jobs over the workload's tables
"""

__version__ = "0.1.0"
