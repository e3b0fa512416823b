"""DataFrame operators: joins, group statistics, radius search, ordered scans, profiles."""
