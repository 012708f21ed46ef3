"""Order, menu and inventory analytics for a café back office, built on Spark DataFrames.

Every operator is a pure function from DataFrames to a DataFrame: it declares a plan and
leaves execution to Catalyst, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
