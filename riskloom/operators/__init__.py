"""DataFrame-to-DataFrame building blocks of the feature jobs."""
