"""DataFrame-to-DataFrame operators over bars, features, requests and run records."""
