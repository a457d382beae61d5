"""DataFrame-to-DataFrame operators: ingest, tables, series, forecasts, blends, stats."""
