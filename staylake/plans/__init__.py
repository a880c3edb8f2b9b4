"""Business metrics and the layered batch jobs."""
