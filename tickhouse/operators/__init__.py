"""DataFrame -> DataFrame operators over landed quotes, runs and staff rows."""
