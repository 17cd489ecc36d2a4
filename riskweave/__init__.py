"""Distributed fraud scoring for card transactions on Spark DataFrames.

The package enriches transactions with card holder, merchant and terminal
attributes, profiles and encodes them, assigns reproducible cross-validation
folds, grows class-balanced decision trees and trains perceptrons as Spark
jobs, and writes a fraud score for every transaction.

Subpackages:

* ``sources``   - declared-schema readers and the CSV / weight sinks.
* ``functions`` - column expressions (casts, parsing, metrics).
* ``operators`` - DataFrame-to-DataFrame building blocks (joins, profiles,
  encoders, folds, trees, perceptrons, weight snapshots).
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the enrichment, counting
  and scoring jobs.
"""

__version__ = "0.1.0"
