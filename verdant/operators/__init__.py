"""DataFrame-to-DataFrame operators of the model lifecycle."""
