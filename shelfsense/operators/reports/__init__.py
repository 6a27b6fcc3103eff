"""Behaviour reports on the unfiltered history, including bots, repeats and anomalous rows."""
