"""creditmart: credit-risk data and model-monitoring jobs on Apache Spark.

The package turns monthly loan, customer-profile and clickstream feeds into
bronze, silver and gold tables, derives delinquency labels and point-in-time
features, fits and promotes default models with Spark ML, scores loans, and
monitors drift and cohort performance.  Every operator is a DataFrame to
DataFrame function, so one Spark plan covers many months at once and no
row-level data passes through the Spark driver.

Layout:

* ``sources``    - declared table schemas, partitioned Parquet store, CSV/JSON sinks
* ``functions``  - column-level helpers (text parsing, dates, number formatting)
* ``operators``  - the data operators (cleaning, labels, features, metrics, drift...)
* ``plans``      - complete jobs that read a data folder and return a result frame
* ``streaming``  - Structured Streaming versions of the loan jobs
"""

__version__ = "0.1.0"
