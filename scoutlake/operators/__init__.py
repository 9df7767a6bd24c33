"""DataFrame-to-DataFrame building blocks of the screening and research jobs."""
