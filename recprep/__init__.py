"""recprep: Spark-native preparation of recommender inputs.

Turns raw catalogue, metadata, review and user exports into clean typed
tables, a joined catalogue, per-user and per-game behaviour features and
text-embedding features, and profiles every stage for data quality. All
work is expressed as DataFrame plans so Catalyst and adaptive execution
choose the physical strategy.
"""

__version__ = "0.1.0"
