"""DataFrame-to-DataFrame operators. None of them holds session state."""
