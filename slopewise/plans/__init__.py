"""Run configuration, calendar arithmetic and output column naming."""
