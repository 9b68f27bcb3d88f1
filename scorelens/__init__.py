"""Spark analytics for arcade rhythm-game player data.

The package turns tables of players, best scores, the chart catalogue,
regional play history and a rating lookup table into chart recommendations
per rating band, rating histograms, play-count statistics and regional
summaries.  Every job is a plain DataFrame plan, so it runs unchanged from a
laptop to a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
