"""flickfit: rating analysis and prediction on Spark.

The package reads a ratings log and a movie catalogue, builds repeatable
stratified training and validation sets, profiles the data, fits additive
movie/user/year/genre effect models with penalties, tunes and scores them by
RMSE, and delivers half-star predictions.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales out with the data.

Layout:

* ``functions``  column expressions (parsing, year extraction, rounding)
* ``sources``    readers for the stored tables and the raw ``::`` deliveries
* ``operators``  DataFrame -> DataFrame building blocks (split, effects, ...)
* ``plans``      jobs composed from the operators, one per published result
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
