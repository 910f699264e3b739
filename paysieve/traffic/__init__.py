"""Traffic monitoring with fixed-size sketches."""
