"""DataFrame operators: staging, KPI aggregation, profiling, checks, dashboard and clans."""
