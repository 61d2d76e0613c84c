"""tidings: social-post analytics on Spark.

Batch and streaming jobs over a post stream, collector exports, saved search
responses and a labelled training corpus. Every job is a DataFrame transform
(``Column -> Column`` or ``DataFrame -> DataFrame``); I/O stays in
``tidings.sources`` and named end-to-end jobs live in ``tidings.plans``.
"""

__version__ = "0.1.0"
