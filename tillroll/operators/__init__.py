"""DataFrame operators: cleaning, quantiles, customers, RFM, dashboard, quality, clustering."""
