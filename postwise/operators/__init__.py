"""DataFrame-to-DataFrame operators: staging, dimensions, facts, bridges, KPIs, reports, checks and analyses."""
