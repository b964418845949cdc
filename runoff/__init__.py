"""Claims reserving on Spark.

From a table of claim payments this library cleans and profiles the data, builds
yearly, quarterly and monthly development triangles, estimates unpaid claims with the
chain-ladder method, bootstraps the distribution of those reserves and reports risk
margins.  Every step is a DataFrame-in, DataFrame-out function that handles all
segments (classes of business, reported segments or reserving runs) in one Spark job.

Packages:

* ``runoff.sources``   -- readers, cleaning of uploaded text, writers.
* ``runoff.functions`` -- column expressions: periods, dates, amounts, quantiles, draws.
* ``runoff.operators`` -- triangles, chain ladder, bootstrap, margins, insights, cohorts.
* ``runoff.plans``     -- end-to-end jobs over named tables in a folder.
* ``runoff.streaming`` -- incremental jobs over payment files as they are posted.
"""

__version__ = "0.1.0"
