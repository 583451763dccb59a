"""marquee: ratings analytics and recommendations on Spark.

The package turns a raw ratings feed, a movie catalogue export, an id bridge
between the two and a list of user-movie pairs into clean tables, movie
features, rating models, predictions and movie-to-movie similarities.

Layout:

* ``functions`` - Column expressions (text, dates, Python-literal lists).
* ``sources``   - Readers that validate raw inputs, and sinks.
* ``operators`` - Reusable DataFrame operators (dedupe, top-k, splits,
  latest-row merge, cosine similarity, sketches, substring peers).
* ``plans``     - One job per deliverable, each callable as ``job(spark, folder)``.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
