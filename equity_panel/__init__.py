"""Daily stock-market data on Spark: incremental stores, the daily panel,
cleaning, returns, feature scaling and monthly factor analysis."""
