"""DataFrame-to-DataFrame building blocks of the planning jobs."""
