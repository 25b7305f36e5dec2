"""Predictive models trained on the programme's historical data."""
