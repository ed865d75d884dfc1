"""DataFrame operators over the demand panel and its snapshot."""
