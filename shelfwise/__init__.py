"""shelfwise: retail demand and replenishment analytics on Spark.

Every job is a DataFrame-to-DataFrame function over the sales, stock and
catalog tables: clean and type the raw loads, build the daily demand panel
of every product and city, find urgent stock, allocate supply, price
purchase orders, forecast demand and score the forecasts.
"""

from shelfwise.settings import Settings

__all__ = ["Settings"]
