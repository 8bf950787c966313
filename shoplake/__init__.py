"""shoplake: an e-commerce clickstream and change-data warehouse on Spark.

The same operators run over batch tables and Structured Streaming sources:
app logs are cleaned, repaired and split; database change records are routed
to fact topics and dimension tables by editable rules; orders, lines and
payments are joined into wide rows; visitor measures are summed per window.
"""

__version__ = "0.1.0"
