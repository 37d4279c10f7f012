"""Fast approximate queries using bounded-size sketches and samples."""
