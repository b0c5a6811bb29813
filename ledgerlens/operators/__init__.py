"""DataFrame -> DataFrame operators of the filing analytics job."""
