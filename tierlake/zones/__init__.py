"""Zone network analytics: flow ranking, travel times, service areas and demand clustering."""
