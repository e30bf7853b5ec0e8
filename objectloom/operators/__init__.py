"""DataFrame-to-DataFrame operators of the publishing jobs."""
