"""DataFrame -> DataFrame operators: staging, state, lifecycle, attribution, KPIs, checks."""
