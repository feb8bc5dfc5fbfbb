"""DataFrame -> DataFrame operators over action logs, orders, comments and profiles."""
