"""DataFrame operators: sales fact and selections, finance, customers,
products, daily metrics, forecasts, quantiles, anomalies, data quality,
retail calendar and weighted draws."""
