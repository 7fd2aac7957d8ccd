"""Read-only reports on pending envelopes, loaded targets and the control log."""
