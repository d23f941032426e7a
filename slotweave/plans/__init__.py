"""The lookup plan, the job, its sinks and ready-made queries."""
