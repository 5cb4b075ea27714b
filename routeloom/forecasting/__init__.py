"""Demand, delay and crowding forecasts. All series are fitted in parallel using Spark expressions."""
