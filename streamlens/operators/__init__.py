"""DataFrame-to-DataFrame operators of the search and text jobs."""
