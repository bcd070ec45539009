"""reelstat: ratings analytics and a baseline bias recommender on Spark DataFrames.

The package is organised by role:

* ``sources``    typed readers for the rating log, the catalogue and raw text drops
* ``functions``  column expressions (title years, UTC calendar fields, rating grid checks)
* ``operators``  reusable DataFrame -> DataFrame building blocks (histograms, moments,
                 box plots, local regression, stratified splits, the bias model)
* ``plans``      the named analyses and jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming versions of the ingest and running-statistics jobs
"""

__version__ = "0.1.0"
