"""routecast: route-level daily freight demand forecasting on Spark.

A route is an ordered pair of transfer hubs (origin, destination). Demand is
measured in desi (volumetric weight). The library cleans raw shipment history,
turns it into daily per-route series on one shared calendar, derives lag,
rolling and calendar features, and forecasts with two methods:

* a weekday-seasonal baseline (recent level times a clamped weekday factor),
* a recursive gradient-boosted-tree forecast with trend blending and risk
  uplifts.

Every step is a DataFrame transformation, so the work is partitioned by Spark
across routes and days.
"""

from routecast.columns import DAY, DEMAND, DESTINATION, FORECAST, ORIGIN, ROUTE

__all__ = ["ORIGIN", "DESTINATION", "DAY", "DEMAND", "FORECAST", "ROUTE"]
