"""Predictive and clustering models built on the star schema.

Predictive jobs train on purchases before their ``cutoff`` and return the later ones with both actual
and predicted values, so every run doubles as a backtest. Results are deterministic across reruns.
"""

DEFAULT_CUTOFF = "2018-05-01"
