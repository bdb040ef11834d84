"""Air-quality analysis: readings cleanup, station trends, hotspots and PM2.5 forecasting."""
