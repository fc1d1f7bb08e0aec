"""varejo: retail analytics on Spark.

Composable DataFrame functions over a store's customers, products, orders
and order lines: the sales fact, revenue and margin reports, regional
breakdowns, cohort retention, RFM segments, product and basket analysis,
weekly forecasts, anomaly detection, data-quality audits, retail-calendar
features, weighted draws, versioned publishing and streaming metrics.
"""

__version__ = "0.1.0"
