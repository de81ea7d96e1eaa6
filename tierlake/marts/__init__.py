"""Gold data marts built from stored trips: demand, revenue, routes and fleet utilization."""
