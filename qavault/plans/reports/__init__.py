"""Standard reports and the batch jobs that write them for the dashboard."""
