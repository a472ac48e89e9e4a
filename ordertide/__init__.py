"""Order analytics on Spark.

Reads landed order documents (as an order API returns them) for any number of
stores, accounts for refunds, cancellations and discounts, and builds weekly
sales reports, SKU breakdowns, a reconciliation of order totals against line
totals, and audits of the extraction that landed the data.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own relational operators; nothing runs until a sink or an action asks for it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
