"""DataFrame -> DataFrame operators over series keyed by ticker and ordered by date."""
