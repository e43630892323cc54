"""DataFrame operators: events, summaries, alerts, reports, sequences, stored tables, calibration, models."""
