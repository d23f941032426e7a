"""DataFrame operators of the lookup job."""
