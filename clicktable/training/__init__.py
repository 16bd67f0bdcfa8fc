"""Data-parallel training of any model, with the embeddings and their optimizer state kept as a table."""
