"""reviewlake: Spark jobs that turn captured review pages, discussion threads and
video comments into clean, deduplicated, sentiment-labelled tables.

Subpackages:

* ``sources``   - capture tables, payload schemas, HTML and thread extraction, CSV I/O
* ``functions`` - ``Column -> Column`` text helpers (word counts, ratings, URLs, cleaning)
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (first-per-key, quotas,
  block prefix scans, near-duplicate search, connected components)
* ``plans``     - the jobs: one function per result table, each taking
  ``(spark, root)`` where ``root`` is the folder holding the capture tables
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
