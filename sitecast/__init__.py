"""sitecast: yearly incident-count forecasting per location, built on Spark.

The package turns a raw incident log into a gap-filled location-by-year
panel, derives lag, trend, seasonal and history features, selects and fits
tree ensembles with Spark ML, evaluates published forecasts and writes ranked
forecasts. Every step is a lazy DataFrame transformation so Catalyst can prune,
push down and fuse the work; only bounded one-row results reach the driver.
"""

from sitecast.config import NA_TOKENS, Params

__all__ = ["NA_TOKENS", "Params"]
__version__ = "0.1.0"
