"""creditlake: governed lending-risk analytics on Spark.

Stages raw core-banking extracts, builds loan marts and portfolio-risk
metrics, runs data-quality and contract checks, discovers and masks personal
data, and analyses job runs in batch and as a stream.
"""
