"""The three standard queries and the batch application that runs them on input files."""
