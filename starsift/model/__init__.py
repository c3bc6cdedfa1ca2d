"""The rating model: training, scoring, serving and evaluation.

A model is a table with one row per ``category, side, entity_id`` and a ``factors`` vector. A user's
predicted rating of a product of the same category is the dot product of their vectors.
"""
