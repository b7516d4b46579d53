"""Machine learning models.

Global models are fitted from fixed-size sums aggregated by Spark, so training data never leaves
the executors. Per-coin models are fitted inside tasks, on each coin's packed daily series.
"""
