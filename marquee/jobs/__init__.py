"""Runnable jobs, one per deliverable, each a function ``job(spark, folder)``.

``folder`` holds the input tables (see :mod:`marquee.tables`). Every job
returns a DataFrame; jobs that also persist outputs write them below the
shared folder named by ``spark.checkpoint.dir`` (see :mod:`marquee.session`).

* :mod:`marquee.jobs.ratings`    - feed validation, ingest and rating statistics.
* :mod:`marquee.jobs.catalogue`  - catalogue cleaning, imputation and features.
* :mod:`marquee.jobs.models`     - ALS and linear-regression rating models.
* :mod:`marquee.jobs.similarity` - movie-to-movie similarity.
* :mod:`marquee.jobs.streams`    - Structured Streaming versions of the feed jobs.
"""
