"""tessera: retail, issue-tracker, service-call and data-cleaning analytics on Spark.

Every job is a plain function over Spark DataFrames. Column helpers live in
``tessera.functions``, reusable DataFrame operators in ``tessera.operators``,
readers and writers in ``tessera.sources``, the domain jobs in
``tessera.plans`` and the continuous jobs in ``tessera.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
