"""Simulations of production streaming scenarios: restarts, crashes, concurrent writers, late data.

Each drill replays stored input through the real jobs in a temporary lake and returns the result,
so a team can validate a procedure or setting against its own data before relying on it.
"""
