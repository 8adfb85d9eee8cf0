"""Published warehouse outputs: headline KPIs, dashboard tables, slices and extracts."""
