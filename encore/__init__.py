"""encore: listening analytics and recommendations on Spark.

From a listener profile file and a scrobbled play log the package builds a
deduplicated track catalogue with dense integer ids, re-keys the plays, counts
them, ranks each listener's favourite tracks, trains and tunes an
implicit-feedback ALS model, scores top-k recommendations (from a trained model
or from stored factor tables), and publishes the serving tables as files or
through a staged database load.

Layout:

* ``functions``  column expressions (tag parsing, compatibility, rounding, labels)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers and writers (tab/comma text, per-listener folders, JDBC)
* ``streaming``  Structured Streaming versions of the counting jobs
* ``plans``      runnable jobs over a folder of input tables
"""

__all__ = ["session", "schemas"]
