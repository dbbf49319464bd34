"""DataFrame operators: grouping, matching, imports, reports, changes and checks."""
