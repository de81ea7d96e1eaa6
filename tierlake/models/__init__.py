"""Models trained on stored trips: fares, durations, tips, demand and anomalies."""
