"""landlens: land-sale and point-of-interest preparation jobs on Apache Spark.

Every public function is either a ``Column -> Column`` builder (``landlens.functions``)
or a ``DataFrame -> DataFrame`` operator (``landlens.operators``). End-to-end jobs that
read tables from a folder and write results live in ``landlens.plans``; incremental
versions of two of them live in ``landlens.streaming``.
"""

__version__ = "0.1.0"
