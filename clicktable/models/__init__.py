"""Neural click models and batch inference on Spark.

Embedding tables grow with the data, so they are kept as DataFrames and joined to the input rows. The network
weights have a fixed size; tasks apply them with NumPy to one batch of joined rows at a time.
"""
