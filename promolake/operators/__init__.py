"""DataFrame operators: reports, views, identifier allocation and lifecycle jobs."""
