"""DataFrame operators that work on any table of dated records."""
