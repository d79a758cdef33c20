"""txnrisk: card-payment risk analytics as composable Spark DataFrame jobs.

Layers, each a set of ``DataFrame -> DataFrame`` functions:

* ``sources``    -- reading and writing the raw, silver and gold tables and watchlists
* ``functions``  -- column expressions: text cleaning, parsing, masking, statistics
* ``operators``  -- cleansing, features, history windows, rules, detectors, scoring,
                    reports, the boosted-tree model and the isolation forest
* ``plans``      -- named end-to-end jobs that read a table folder and return a result
* ``streaming``  -- Structured Streaming forms of the silver and gold refresh
"""

__version__ = "0.1.0"
