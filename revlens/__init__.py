"""revlens: review analytics and product recommendation as Spark DataFrame jobs.

The library turns raw review exports and a product catalogue into ranked
product recommendations.  Its stages are plain DataFrame transformations:

* ``sources``   declared-schema readers, versioned table writers, model bundles
* ``functions`` Column builders (parsing, text normalisation, scores, trees)
* ``operators`` DataFrame -> DataFrame steps (prepare, mine, score, rank, train)
* ``plans``     whole jobs that read the input tables and compose operators
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["config"]
