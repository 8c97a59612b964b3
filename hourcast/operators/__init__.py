"""DataFrame -> DataFrame operators over long, series-keyed tables."""
